"""Tests for fault tolerance: jobs must not depend on executor-local state."""

import pytest
from pyspark.sql import DataFrameWriter

from reelwire.queries import article_steps, articles, similarity
from tests.test_against_sql import check, name_of


def simulate_executor_loss(spark) -> None:
    """Unregister the executor's shuffle output and remove all cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        article_steps.assign_ids,
        articles.article_dispositions,
        similarity.debiased_title_ratings,
    ],
    ids=name_of,
)
def test_query_recovers_from_executor_loss_after_each_write(
    spark, odd_dir, as_if_huge, monkeypatch, query
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    check(spark, odd_dir, query)
