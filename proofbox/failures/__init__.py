"""Build failure processing: events, circuit breaker, log retrieval and diagnosis."""
