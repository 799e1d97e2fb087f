"""Small helpers for building and sizing DataFrames."""

import math
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_INPUT_SETTING = "spark.reelwire.smallInputBytes"
SMALL_INPUT_BYTES = 32 << 20
# Rows expand to tens of times their on-disk size when a task sorts or groups them.
TASK_BYTES_SETTING = "spark.reelwire.storedBytesPerTask"
TASK_BYTES = 4 << 20
STORED_ROW_BYTES = 8
MAX_ESTIMATED_TASKS = 2_000


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimizer."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for a scan but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def fits_in_tasks(df: DataFrame, num_tasks: int = 1) -> bool:
    """Return whether the estimated size is within the small-input limit for ``num_tasks`` tasks."""
    bytes_per_task = int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )
    return estimate_size_bytes(df) <= num_tasks * bytes_per_task


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count that keeps the data per task bounded in a sort or aggregation.

    Spark coalesces shuffle partitions by compressed size, which puts many millions of narrow rows
    in one task. Very high size estimates are unreliable, so those fall back to a row count.
    """
    spark = df.sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    size_bytes = estimate_size_bytes(df)
    if size_bytes > MAX_ESTIMATED_TASKS * bytes_per_task:
        size_bytes = df.count() * STORED_ROW_BYTES
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / bytes_per_task)
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, *keys) if fits_in_tasks(df, parallelism) else df


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Spark inlines a regular column's expression into every filter on it, but not a generator's.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
