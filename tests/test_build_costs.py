"""Test that a large build avoids recomputing expensive steps and compresses its tables."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from proofbox.models.lineage import MODELS, resolve
from proofbox.sinks.warehouse import Warehouse
from tests.support import settings


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of each published table."""
    input_files = {}
    original_publish = Warehouse.publish_table

    def record_input_files(warehouse, df, name, *args):
        input_files[name] = " ".join(df.inputFiles())
        return original_publish(warehouse, df, name, *args)

    monkeypatch.setattr(Warehouse, "publish_table", record_input_files)
    return input_files


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    warehouse, chosen, codec
):
    spark = warehouse.spark
    with settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        (path,) = warehouse.publish_table(
            spark.range(9).coalesce(1), "packed"
        ).inputFiles()
    assert pq.read_metadata(path).row_group(0).column(0).compression == codec
