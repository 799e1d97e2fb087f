"""Top-k, deduplication and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwire.functions.arrays import literal_array
from reelwire.schemas import BIGINT
from reelwire.scratch import materialize

SortOrder = Sequence[str | Column]


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank``; only ``k`` rows per task are merged."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def _filter_by_row_number(
    df: DataFrame, keys: SortOrder, order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Each input partition is limited to ``k`` rows per group before the shuffle, so a huge group
    costs no more than a small one. Spark applies this optimization itself unless ``k`` is large.
    """
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_split", F.spark_partition_id())
        df = _filter_by_row_number(
            with_partition_id, [*keys, "_split"], order, k, rank_col
        ).drop("_split", rank_col)
    return _filter_by_row_number(df, keys, order, k, rank_col)


def keep_first(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``; null keys compare as equal."""
    return top_k_per_group(df, keys, order, 1, "_rank").drop("_rank")


def add_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from 1 in ``order``, and also return the row count.

    The rows are range-partitioned, sorted and materialized with monotonically increasing IDs.
    Per-partition offsets then convert the IDs to row numbers that are stable across task retries.
    """
    indexed = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (max((index for index, _, _ in partition_stats), default=0) + 1)
    total = 0
    for index, min_id, count in sorted(partition_stats):
        offsets[index] = total + 1 - min_id
        total += count
    row_number = F.col("_place") + literal_array(offsets, BIGINT)[F.col("_range")]
    return indexed.withColumn(output_col, row_number).drop("_range", "_place"), total
