"""Tests for keeping Spark task size independent of table size when running checks."""

import pyarrow.parquet as pq
import pytest
from proofbox.operators import tasks
from proofbox.operators.frames import input_bytes


def test_restores_config_when_last_context_exits_with_error(spark):
    session = spark.newSession()
    session.conf.set(tasks.SCAN_SETTING, "1m")
    original_conf = session.conf.getAll
    first_context = tasks.small_tasks(session.range(1))
    first_context.__enter__()
    with pytest.raises(InterruptedError), tasks.small_tasks(session.range(1)):
        first_context.__exit__(None, None, None)
        assert session.conf.get(tasks.SHUFFLE_SETTING) == str(tasks.SHUFFLE_BYTES)
        assert session.conf.get(tasks.SCAN_SETTING) == str(1 << 20)
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_input_bytes_is_zero_when_size_is_unknown(spark):
    assert (
        input_bytes(spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint"))
        == 0
    )
