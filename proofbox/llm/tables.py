"""Shared helpers for the corpus operators: text UDFs, id handling and pass-through columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from proofbox.operators.graphs import connected_components
from proofbox.operators.joins import lookup_join
from proofbox.session import apply_defaults
from proofbox.sinks.folders import materialize
from proofbox.sources.readers import open_tables

# A hash table of this many bigint keys takes under 200 MB.
MAX_BROADCAST_KEYS = 3_000_000

# Keep batches small: each is copied several times off-heap, in both the JVM and Python.
TEXT_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

TextAnalyzer = Callable[[str], tuple]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``location``."""
    return open_tables(spark, location, [name])[name]


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def analyze_text(
    analyzer_factory: Callable[[], TextAnalyzer], schema_ddl: str
) -> Column:
    """Apply a Python analyzer to each ``text``, producing the columns in ``schema_ddl``.

    Each task calls ``analyzer_factory`` once to initialize the analyzer. Texts are sent in batches
    of about 2 MB unless the session sets its own batch size. Larger texts are never split.
    """
    apply_defaults(SparkSession.active(), TEXT_BATCH_SETTINGS)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def analyze_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyzer = analyzer_factory()
        for texts in batches:
            yield pa.array([analyzer(text.as_py()) for text in texts], arrow_type)

    # The generator blocks predicate pushdown, which could make Spark evaluate the UDF twice.
    return F.inline(F.array(analyze_batches(sanitized_text())))


def add_text_features(
    docs: DataFrame, analyzer_factory: Callable[[], TextAnalyzer], schema_ddl: str
) -> DataFrame:
    """Add the :func:`analyze_text` columns to ``docs``, replacing any with the same name."""
    passthrough_df = docs.drop(*StructType.fromDDL(schema_ddl).names)
    return passthrough_df.select("*", analyze_text(analyzer_factory, schema_ddl))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def dedupe_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate by id, keeping the row whose content sorts last and all rows with a null id.

    In the common case of no duplicate ids, only the id column is scanned.
    """
    non_null_df = df.where(F.isnotnull(key))
    if non_null_df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    rank = unique_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(
        F.desc(content), F.struct("*").cast("string")
    )
    deduped_df = non_null_df.withColumn(rank, F.row_number().over(window)).where(
        F.col(rank) == 1
    )
    return materialize(deduped_df.drop(rank).union(df.where(F.isnull(key))))


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join wide rows against a materialized column of bigint keys.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the texts.
    Larger key sets use a shuffle hash join, which avoids a sort.
    """
    strategy = "broadcast" if keys_df.count() <= MAX_BROADCAST_KEYS else "shuffle_hash"
    return df.join(keys_df.hint(strategy), key == keys_df[0], how)


def min_id_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of edges ``(a, b)`` with its component's minimum id, ``component_id``."""
    components = connected_components(edges)
    component_ids = components.groupBy("leader").agg(
        F.min("node").alias("component_id")
    )
    return lookup_join(components, component_ids, ["leader"], "inner").drop("leader")


def salt_groups(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    bucket_size: int,
    weight: Column,
) -> DataFrame:
    """Add ``part`` and ``n_parts``, hashing each group into buckets of about ``bucket_size``."""
    bucket_counts = df.groupBy(*keys).agg(
        F.ceil(F.sum(weight) / bucket_size).alias("n_parts")
    )
    joined_df = lookup_join(df, bucket_counts, keys, "inner")
    return joined_df.withColumn("part", F.pmod(F.xxhash64(member_col), "n_parts"))
