"""Skew-aware and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.operators.frames import fits_broadcast, is_small, shuffle_partitions

HOT_KEY_SHARE = 0.002
LOOKUP_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def hot_key_predicate(
    df: DataFrame, keys: Sequence[Column], share: float = HOT_KEY_SHARE
) -> Column:
    """Build a predicate matching every key in over ``share`` of the rows, with false positives.

    Finds at most ``1 / share`` keys in a single pass over the key columns, without shuffling them.
    """
    key_hash = F.xxhash64(*keys)
    frequent_hashes = (
        df.select(key_hash.alias("key")).freqItems(["key"], share).first()[0]
    )
    return key_hash.isin(frequent_hashes)


def _exact_hot_key_predicate(df: DataFrame, keys: Sequence[Column]) -> Column:
    """Like :func:`hot_key_predicate`, with an extra counting pass to remove false positives."""
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(F.when(hot_key_predicate(df, keys), key_hash)).count().collect()
    threshold = HOT_KEY_SHARE * sum(count for _, count in counts)
    return key_hash.isin(
        [key for key, count in counts if key is not None and count > threshold]
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    buckets: int | None = None,
) -> DataFrame:
    """Equi-join ``df`` to a lookup table, handling skewed join keys.

    Spark broadcasts a small lookup. If only ``df`` is small, as in a micro-batch, a semi-join
    filters the lookup during its scan to avoid shuffling all of it. If both sides are large,
    hot keys are salted and only their lookup rows are replicated for each salt.
    The salt is based on the input partition id, so it can spread identical rows and is stable
    across task retries. Detecting hot keys requires an extra scan of the join keys of ``df``.

    Pass ``buckets`` if the result will be bucketed by the join keys. Two large sides are then
    joined in one task per bucket. Rows with hot keys are not shuffled; their lookup rows, which
    must be few, are broadcast instead.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"A lookup join is one of {', '.join(LOOKUP_JOIN_TYPES)}, not {how!r}"
        )
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    if is_small(df):
        keys_df = df.select(keys)
        matches = (
            lookup.join(keys_df, keys, "left_semi")
            if fits_broadcast(keys_df)
            else lookup
        )
        return df.join(matches, keys, how)

    # Hashes depend on the data type, so cast the keys on both sides to their common type first.
    common_schema = df.select(*keys).union(lookup.select(*keys)).schema
    typed_keys = [F.col(field.name).cast(field.dataType) for field in common_schema]
    if buckets:
        is_hot = _exact_hot_key_predicate(df, typed_keys)
        bucketed = df.filter(~is_hot).repartition(buckets, *keys)
        matches = lookup.filter(~is_hot).repartition(buckets, *keys)
        hot_joined = df.filter(is_hot).join(
            F.broadcast(lookup.filter(is_hot)), keys, how
        )
        return bucketed.join(matches.hint("shuffle_hash"), keys, how).unionByName(
            hot_joined
        )

    is_hot = hot_key_predicate(df, typed_keys)
    salt_count = F.when(is_hot, shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn("_salt", F.spark_partition_id() % salt_count)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
