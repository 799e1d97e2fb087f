"""Test that multi-step operators do not depend on executor-local state."""

import pytest
from pyspark.sql import DataFrameWriter

from reelwire.llm import queries
from tests.support.frames import assert_rows_equal, fetch_sql_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize("name", ["near_duplicate_groups", "top_inner_products"])
def test_query_tolerates_executor_loss_after_every_write(
    spark, sample_dir, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    expected = fetch_sql_rows(sample_dir, getattr(queries, f"{name.upper()}_SQL"))
    assert_rows_equal(getattr(queries, name)(spark, sample_dir), expected)
