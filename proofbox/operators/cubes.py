"""Cubes with exact distinct counts."""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from proofbox.functions.money import sum_or_zero
from proofbox.operators.frames import is_small, reusable, union_all
from proofbox.operators.joins import lookup_join

# Maximum number of hot values per counted column: one for each bit of a bigint.
MASK_BITS = 64


def _grouping_sets(dimensions: Sequence[str]) -> dict[frozenset[str], int]:
    """Map each subset of the dimensions to its cube grouping id."""
    return {
        frozenset(keys): sum(
            1 << bit for bit, d in enumerate(dimensions[::-1]) if d not in keys
        )
        for size in range(len(dimensions) + 1)
        for keys in combinations(dimensions, size)
    }


def _prefixes(order: Sequence[str]) -> set[frozenset[str]]:
    return {frozenset(order[:size]) for size in range(len(order) + 1)}


def _encode_hot_values_as_bits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column's hot values with null and encode them as bits in ``<column>_bit``.

    A hot value may occur in every cube cell, and sorting its cells would send them all to one task.
    """
    if is_small(df):
        return df.withColumns({f"{column}_bit": F.lit(0) for column in columns})

    frequent_items = df.freqItems(list(columns), 1 / MASK_BITS).first()
    for column, candidates in zip(columns, frequent_items, strict=True):
        hot_values = [value for value in candidates if value is not None]
        is_hot = F.col(column).isin(hot_values)
        hot_values_array = F.lit(hot_values).cast(ArrayType(df.schema[column].dataType))
        bit_index = (F.array_position(hot_values_array, F.col(column)) - 1).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        df = df.withColumns(
            {
                f"{column}_bit": F.when(is_hot, bit),
                column: F.when(~is_hot, F.col(column)),
            }
        )
    return df


def _filter_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose non-null value of ``column`` occurs more than once."""
    non_null_df = df.filter(F.isnotnull(column))
    duplicate_values = (
        non_null_df.groupBy(column).count().filter("count > 1").select(column)
    )
    return lookup_join(non_null_df, reusable(duplicate_values), [column], "left_semi")


def _count_duplicates(
    df: DataFrame, dimensions: Sequence[str], column: str
) -> DataFrame:
    """Count duplicates of ``column`` for each grouping set, reported at the finest grain.

    Sorting a value's cells by the dimensions gives the group boundaries for every prefix of
    the sort order, so a few sorts cover all grouping sets.
    """
    pending = _grouping_sets(dimensions)
    cells = df.filter(F.isnotnull(column)).groupBy(column, *dimensions).count()
    row_count, agg_exprs = F.sum("count"), []
    while pending:
        order = max(
            permutations(dimensions), key=lambda o: len(_prefixes(o) & pending.keys())
        )
        window = Window.partitionBy(column).orderBy(*order)
        first_change = F.when(F.lag(column).over(window).isNull(), 0)
        covered_sets = sorted(_prefixes(order) & pending.keys(), key=len)
        for position, dimension in enumerate(order[: len(covered_sets[-1])], start=1):
            first_change = first_change.when(
                ~F.equal_null(F.lag(dimension).over(window), dimension), position
            )
        change_column = f"_change_{len(agg_exprs)}"
        cells = cells.withColumn(change_column, first_change)
        for keys in covered_sets:
            first_occurrences = F.count_if(F.col(change_column) <= len(keys))
            agg_exprs.append(
                (row_count - first_occurrences).alias(f"{column}_{pending.pop(keys)}")
            )
    return cells.groupBy(*dimensions).agg(*agg_exprs)


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, str],
    distinct_counts: Mapping[str, str],
    mostly_unique: Collection[str] = (),
) -> DataFrame:
    """Compute sums and exact distinct counts for every grouping set of a few dimensions.

    Both mappings go from output column to input column; ``rolled_up`` is the grouping id. A plain
    cube would shuffle each row once per grouping set and distinct count. Here a distinct count is
    the row count minus the duplicate count, plus the set bits in a bitmask of hot values. All three
    roll up, so only the finest-grain aggregates are cubed.

    ``mostly_unique`` is a performance hint and does not affect results. For those counted columns,
    duplicate values are found first by shuffling just that column, and only their rows are sorted.
    """
    temp_columns = {name: f"_{name}" for name in distinct_counts}
    df = df.withColumns(
        {temp_columns[name]: F.col(c) for name, c in distinct_counts.items()}
    )
    df = _encode_hot_values_as_bits(df, list(temp_columns.values()))

    def count_duplicates_for(name: str) -> DataFrame:
        column = temp_columns[name]
        should_prefilter = distinct_counts[name] in mostly_unique
        candidates_df = _filter_duplicate_values(df, column) if should_prefilter else df
        return _count_duplicates(candidates_df, dimensions, column)

    totals = df.groupBy(*dimensions).agg(
        *[F.sum(column).alias(name) for name, column in sums.items()],
        *[F.count(column).alias(name) for name, column in temp_columns.items()],
        *[
            F.bit_or(f"{column}_bit").alias(f"{column}_bits")
            for column in temp_columns.values()
        ],
    )
    grouping_id = F.grouping_id().cast("int")

    def build_distinct_count(name: str, column: str) -> Column:
        duplicate_counts = [
            F.sum(f"{column}_{gid}") for gid in range(2 ** len(dimensions))
        ]
        non_hot_count = F.sum(name) - F.zeroifnull(
            F.get(F.array(*duplicate_counts), grouping_id)
        )
        return (
            non_hot_count + F.zeroifnull(F.bit_count(F.bit_or(f"{column}_bits")))
        ).alias(name)

    return (
        union_all([totals, *map(count_duplicates_for, temp_columns)])
        .cube(*dimensions)
        .agg(
            grouping_id.alias("rolled_up"),
            *[sum_or_zero(name).alias(name) for name in sums],
            *[
                build_distinct_count(name, column)
                for name, column in temp_columns.items()
            ],
        )
        .select("rolled_up", *dimensions, *sums, *distinct_counts)
    )
