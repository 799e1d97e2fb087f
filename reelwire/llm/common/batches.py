"""Helpers for passing texts to NumPy in size-limited slices and returning ragged arrays to Spark."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 17
# Spark's default 64 MB batches and their results use several hundred MB off-heap per task.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def sanitize_text(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield the texts in order as one or more lists, each at most one text over ``slice_bytes``."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end].to_pylist()


def _set_default_batch_size(spark: SparkSession) -> None:
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, str(BATCH_BYTES)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on rows containing full texts, using the batch size of ``map_texts``."""
    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    text: str | Column,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one ``return_type`` value per text.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    _set_default_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def map_text_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    return map_text_batch(sanitize_text(text))


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def build_list_array(
    values: np.ndarray | pa.Array, counts: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
