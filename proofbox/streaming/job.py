"""A wrapper for a streaming query and its output table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from proofbox.session import ROCKSDB_STATE_SETTINGS, apply_defaults


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of ``updates`` to ``store_batch``; ``read`` returns the output table.

    The checkpoint is stored under ``folder``. A new job with the same folder resumes from it. At
    worst the last batch is replayed, overwriting that batch's earlier output.
    """

    folder: str
    updates: DataFrame
    output_mode: str
    store_batch: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``.

        Uses the RocksDB state store unless the session already configures a provider.
        """
        apply_defaults(self.updates.sparkSession, ROCKSDB_STATE_SETTINGS)
        writer = (
            self.updates.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.store_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


@contextmanager
def computed_once(micro_batch: DataFrame) -> Iterator[int]:
    """Cache and fully materialize a micro-batch, yield its row count, and unpersist it on exit.

    Otherwise every action would recompute the batch, and a join could skip partitions, leaving
    their state uncommitted. Caching also gives Spark accurate size statistics for the batch.
    """
    micro_batch.persist()
    try:
        yield micro_batch.count()
    finally:
        micro_batch.unpersist()
