"""Output sinks: the warehouse, incrementally updated tables and the shared working directory."""
