"""Schemas, readers and profiling for the raw tables."""
