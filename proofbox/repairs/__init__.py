"""Analysis of automated repairs: their inputs, code changes and outcomes."""
