"""Sampling, temporary column and join helpers for DataFrames containing full texts."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.skew import lookup_join, rows_per_task
from reelwire.scratch import materialize_with_count


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows, chosen and sorted by hash regardless of partitioning.

    Rows are first filtered to about twice ``size``; otherwise every partition would return ``size``
    rows of its own. Duplicates count once, so they do not shrink the sample.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = (2 * size + 50) / max(
        1, df.agg(F.approx_count_distinct(row_hash)).first()[0]
    )
    sampled = df.filter(row_hash / 2.0**64 + 0.5 <= fraction).distinct()
    return sampled.orderBy(row_hash, *df.columns).limit(size)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_lookup(
    docs: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join documents to a narrow lookup table, shuffling the texts only if the table is large.

    The lookup table is materialized and counted. It is broadcast if it has at most
    ``spark.reelwire.rowsPerTask`` rows; otherwise both sides are shuffled by join key.
    """
    lookup, row_count = materialize_with_count(lookup)
    struct_col = temp_column_name()
    packed = docs.select(*keys, F.struct("*").alias(struct_col))
    if row_count <= rows_per_task(docs.sparkSession):
        joined = packed.join(F.broadcast(lookup), keys, how)
    else:
        joined = lookup_join(packed, lookup, keys, how)
    return joined.select(f"{struct_col}.*", *joined.drop(struct_col, *keys).columns)
