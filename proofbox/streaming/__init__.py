"""Structured Streaming jobs for the sales tables and failure handling.

Late rows are never dropped, and results do not depend on batch boundaries or restarts. The history
this requires is stored in Parquet, partitioned by date or hash bucket, and each micro-batch reads
and writes only the affected partitions. The state store holds only bounded state: two days of
claims and one row per franchise.
"""
