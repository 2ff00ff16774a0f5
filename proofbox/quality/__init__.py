"""Data quality checks that gate builds, and audits of rejected, merged or misparsed records."""
