"""Test working directories, the warehouse and incrementally updated tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from proofbox.operators.frames import from_records
from proofbox.sinks.folders import (
    SHUFFLE_CLEANUP_SETTING,
    interim_tables,
    materialize,
    shared_folder,
)
from proofbox.sinks.partitioned import PartitionedLog, PartitionedState
from proofbox.sinks.warehouse import Warehouse
from tests.support import get_file_mtimes, collect_sorted


def pairs(spark, *rows):
    return from_records(spark, rows, "key int, value string")


def mock_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(pairs(spark, (1, "a")))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_only_local_session_falls_back_to_temp_dir():
    local_session = mock_session_without_shared_dir("local[8]")
    assert shared_folder(local_session) == shared_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session_without_shared_dir("yarn"))


@pytest.mark.parametrize(
    ("target", "base", "layer", "schema"),
    [
        ("prod", "main", " gold ", "gold"),
        ("dev", "mine", "silver", "silver"),
        ("prod", "main", None, "main"),
        ("ci", None, "gold", "agent_ci_gold"),
        ("ci", "trial", " silver", "trial_silver"),
        ("ci", "trial", None, "trial"),
    ],
)
def test_schema_names(warehouse, target, base, layer, schema):
    assert (
        replace(warehouse, target=target, base_schema=base).schema_name(layer) == schema
    )


@pytest.mark.parametrize(
    "change", [{"target": "test"}, {"base_schema": "../gold"}, {"catalog": "a.b"}]
)
def test_rejects_invalid_warehouse_config(warehouse, change):
    with pytest.raises(ValueError):
        replace(warehouse, **change)


def test_publish_overwrites_table_dropped_from_catalog(spark, warehouse):
    warehouse.publish_table(pairs(spark, (1, "old")), "pairs", "gold")
    spark.sql("DROP TABLE gold.pairs")
    for _ in range(2):
        warehouse.publish_table(pairs(spark, (2, "new")), "pairs", "gold")
    assert collect_sorted(spark.table("gold.pairs")) == [(2, "new")]
    assert collect_sorted(warehouse.table("pairs", "gold")) == [(2, "new")]


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_failed_write_preserves_existing_rows(spark, warehouse, partition_by):
    def publish(df):
        warehouse.publish_table(df, f"kept_by_{partition_by}", "gold", partition_by)

    publish(pairs(spark, (1, "old")))
    failing_df = spark.range(2).selectExpr(
        "int(raise_error('made to fail')) AS key", "'new' AS value"
    )
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        publish(pairs(spark, (2, "half")).union(failing_df))
    assert collect_sorted(spark.newSession().table(f"gold.kept_by_{partition_by}")) == [
        (1, "old")
    ]
    assert collect_sorted(warehouse.table(f"kept_by_{partition_by}", "gold")) == [
        (1, "old")
    ]

    publish(pairs(spark, (3, "new")))
    assert collect_sorted(spark.table(f"gold.kept_by_{partition_by}")) == [(3, "new")]
    publish(pairs(spark, (4, "wide")).select(F.lit(True).alias("flag"), "*"))
    assert collect_sorted(spark.table(f"gold.kept_by_{partition_by}")) == [
        (True, 4, "wide")
    ]


def test_other_catalogs_and_scratch_builds_do_not_overwrite_production(
    spark, warehouse
):
    destinations = [
        warehouse,
        replace(warehouse, target="dev", catalog="mine"),
        Warehouse.fresh(spark),
    ]
    for index, destination in enumerate(destinations):
        destination.publish_table(pairs(spark, (index, "a")), "apart", "gold")
    table_names = [
        destination.table_name("apart", "gold") for destination in destinations
    ]
    assert table_names == ["gold.apart", "mine__gold.apart", "scratch_gold.apart"]
    assert [spark.table(name).first().key for name in table_names] == [0, 1, 2]


def test_production_build_takes_permanent_ownership_of_scratch_schema(spark, warehouse):
    scratch_warehouse = Warehouse.fresh(spark)
    for index, destination in enumerate(
        [scratch_warehouse, warehouse, scratch_warehouse]
    ):
        destination.publish_table(pairs(spark, (index, "a")), "pairs", "contested")
    assert spark.table("contested.pairs").first().key == 1


def test_view_writes_no_files_and_is_not_replaced_by_ci_build(spark, warehouse):
    file_backed_df = warehouse.publish_table(
        pairs(spark, (1, "live"), (2, "it's\\")), "pairs", "bronze"
    )
    original_mtimes = get_file_mtimes(warehouse.root)
    warehouse.publish_view(file_backed_df.filter("key = 1"), "pairs", "silver")
    catalog_df = spark.table("bronze.pairs").filter(F.col("value") == "it's\\")
    replace(warehouse, target="ci").publish_view(catalog_df, "pairs", "silver")
    reader_session = spark.newSession()
    assert collect_sorted(reader_session.table("silver.pairs")) == [(1, "live")]
    assert collect_sorted(reader_session.table("agent_ci_silver.pairs")) == [
        (2, "it's\\")
    ]
    assert get_file_mtimes(warehouse.root) == original_mtimes
    with pytest.raises(ValueError, match="stored table"):
        warehouse.publish_view(pairs(spark), "pairs", "silver")


def test_interim_tables_are_deleted_on_context_exit(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with interim_tables(spark) as write_interim:
        interim_path = Path(
            write_interim(pairs(spark, (1, "a")))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert interim_path.exists()
    assert (
        not interim_path.exists()
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )


def test_insert_absent_skips_existing_keys_and_is_idempotent(spark, tmp_path):
    table = PartitionedLog(spark, str(tmp_path), F.col("key") % 2)
    table.insert_absent(pairs(spark, (1, "a"), (2, "b"), (None, "c")), ["key"])
    for _ in range(2):
        late_df = pairs(spark, (2, "late"), (None, "late"), (4, "d"), (4, "d"))
        assert collect_sorted(table.insert_absent(late_df, ["key"], 1)) == [(4, "d")]
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (4, "d"), (None, "c")]
    assert collect_sorted(table.read(["0"], before=1)) == [(2, "b")]


def test_restate_can_empty_partition_and_preserves_others(spark, tmp_path):
    table = PartitionedState(spark, str(tmp_path), F.col("key"))
    table.write(pairs(spark, (1, "a"), (2, "b"), (3, "c")), 9)
    table.restate(pairs(spark, (1, "new")), ["1", "2"], 10)
    assert collect_sorted(table.read()) == [(1, "new"), (3, "c")]
    assert collect_sorted(table.read(["2"], before=10)) == [(2, "b")]


def test_upsert_replaces_rows_by_key_and_reads_only_latest_partition_versions(
    spark, tmp_path
):
    table = PartitionedState(spark, str(tmp_path), F.col("key") % 2)
    batches = [
        [(1, "a"), (1, "b"), (None, "c")],
        [(1, "d"), (2, "e")],
        [(None, "f")],
        [],
        [(2, "g"), (2, "g")],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(pairs(spark, *rows), ["key"], batch_id)
        table.upsert(pairs(spark, *rows), ["key"], batch_id)
    assert collect_sorted(table.read(before=2)) == [(1, "d"), (2, "e"), (None, "c")]
    assert collect_sorted(table.read()) == [(1, "d"), (2, "g"), (2, "g"), (None, "f")]
    scanned_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"part=1/batch=1", "part=none/batch=2", "part=0/batch=4"}


def test_upsert_preserves_other_keys_and_rolls_back_interrupted_attempt(
    spark, tmp_path
):
    table = PartitionedState(spark, str(tmp_path), F.col("key") % 3)
    table.upsert(pairs(spark, (1, "a"), (2, "b"), (5, "c")), ["key"], 0)
    table.upsert(pairs(spark, (1, "stopped"), (3, "stopped")), ["key"], 1)
    table.upsert(pairs(spark, (2, "new")), ["key"], 1)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "new"), (5, "c")]
