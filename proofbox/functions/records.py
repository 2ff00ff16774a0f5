"""Helpers for reading and writing JSON records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofbox.functions.columns import ColumnOrName

# Writer options: keep null fields and format timestamps in UTC with microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Disable two non-standard JSON extensions that Spark accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_fields(df: DataFrame, json_col: str, fields: Sequence[str]) -> DataFrame:
    """Add the top-level ``fields`` of the JSON object in ``json_col`` as variant columns.

    All are null unless the input is exactly one complete object. Variants keep their JSON type,
    so :func:`json_string` and :func:`json_int` can distinguish "1" from 1.
    """
    # Spark ignores trailing content after a complete value. Parsing the input in an array followed
    # by a sentinel element detects both trailing content and truncation. The sentinel holds the
    # input's own hash, so the input cannot forge it by closing the array early.
    checksum = F.md5(json_col)
    wrapped_json = F.concat(
        F.lit("["), F.col(json_col), F.lit(',{"_seal":"'), checksum, F.lit('"}]')
    )
    schema = f"array<struct<{', '.join(f'{name}: variant' for name in fields)}, _seal: string>>"
    is_valid = (F.size("_pair") == 2) & (F.get("_pair", 1)["_seal"] == checksum)
    # Filters cannot be pushed through a generator, so the JSON is parsed once, not once per use.
    return (
        df.withColumn("_pair", F.from_json(wrapped_json, schema, STRICT_JSON))
        .select(*df.columns, F.inline_outer(F.when(is_valid, F.slice("_pair", 1, 1))))
        .drop("_seal")
    )


def json_string(variant: ColumnOrName) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(variant) == "STRING", F.variant_get(variant, "$", "string")
    )


def json_int(variant: ColumnOrName) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 32 bits, otherwise null."""
    return F.when(
        F.schema_of_variant(variant) == "BIGINT", F.try_variant_get(variant, "$", "int")
    )
