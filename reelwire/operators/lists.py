"""Cross joins between a large table and a list of entries, such as the ticker watchlist."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.functions.arrays import literal_array

ENTRIES_PER_CHUNK = 2_000


def _with_entry_chunks(df: DataFrame, entries: DataFrame, chunk_size: int) -> DataFrame:
    """Add the list as an ``_entries`` array column, replicating each row per chunk if it is long."""
    head = entries.limit(chunk_size + 1).collect()
    if len(head) <= chunk_size:
        entry_array = literal_array([entry.asDict() for entry in head], entries.schema)
        return df.withColumn("_entries", entry_array)

    num_chunks = math.ceil(entries.count() / chunk_size)
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted_chunks = (
        entries.groupBy(
            F.pmod(F.xxhash64(*entries.columns), F.lit(num_chunks)).alias("_chunk")
        )
        .agg(F.collect_list(F.struct(*entries.columns)).alias("_entries"))
        .withColumn("_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts)))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1))))
        .join(salted_chunks, ["_chunk", "_lane"])
    )


def cross_join_entries(
    df: DataFrame,
    entries: DataFrame,
    predicate: Callable[[Column], Column] | None = None,
    chunk_size: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Cross join ``df`` with ``entries``, keeping only the pairs that satisfy ``predicate`` if given.

    A list of up to ``chunk_size`` entries is inlined as a literal, avoiding a join or shuffle. A
    longer list is joined in chunks of that size. Entries are filtered before being exploded into rows.
    """
    entry_array = (
        F.col("_entries") if predicate is None else F.filter("_entries", predicate)
    )
    return _with_entry_chunks(df, entries, chunk_size).select(
        *df.columns, F.inline(entry_array)
    )
