"""A PySpark retail sales warehouse with data quality checks and failure analytics."""

__version__ = "0.1.0"
