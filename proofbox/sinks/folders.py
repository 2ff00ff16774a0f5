"""File system helpers and working directories on storage shared by all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SUCCESS_MARKER = "/_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

Materializer = Callable[[DataFrame], DataFrame]

_fallback_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. On a cluster that folder would exist
    on one machine only, so there the setting is required.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _fallback_lock:
        if sc.getCheckpointDir() is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder on shared storage"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="proofbox-"))
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/proofbox/{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that the catalog resolves it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def find_committed_tables(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    markers = find_paths(spark, pattern + SUCCESS_MARKER)
    return [marker.removesuffix(SUCCESS_MARKER) for marker in markers]


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a ``_SUCCESS`` marker even if the cluster disables markers."""
    return df.write.option(SUCCESS_MARKER_OPTION, "true")


def write_table(
    df: DataFrame, base_dir: str, name: str, codec: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table ``name`` under ``base_dir`` and read it back.

    Other contents of ``base_dir`` are untouched, so a caller-supplied directory is safe to use.
    """
    path = f"{base_dir}/{name}"
    writer_with_success_marker(df).mode("overwrite").parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so it is computed only once.

    The result has no lineage, survives executor loss, and gives the planner size statistics.
    """
    return write_table(df, new_folder(df.sparkSession, "step"), "rows")


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose intermediate tables are deleted on exit.

    Within the context, shuffle files are also cleaned up as soon as each query finishes, so a long
    job needs only enough disk for its largest step. Lazy DataFrames that read an intermediate
    table must not be used after the context exits.
    """
    temp_dir = new_folder(spark, "interim")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda df: write_table(df, temp_dir, uuid.uuid4().hex)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
