"""Write flat token files (raw token ids with no index) and count the tokens per document.

Each document is followed by an end-of-document id. Files are split into blocks, and each task reads
only its own blocks and finds the separators with one vectorised comparison. A prefix scan over one
summary row per block then gives each block the number of preceding documents and the start offset
of its first document, which may be many blocks earlier.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwire.llm.common.batches import build_list_array
from reelwire.scratch import materialize, materialize_with_count

BLOCK_TOKENS = 1 << 20
BLOCKS_PER_TASK = 64


@dataclass(frozen=True)
class TokenFormat:
    """Token ids are little-endian unsigned ``width``-byte ints; ``separator`` ends a document."""

    separator: int = 50256
    width: int = 2

    def __post_init__(self) -> None:
        if self.width not in (1, 2, 4) or not 0 <= self.separator < 256**self.width:
            raise ValueError(
                "ids take 1, 2 or 4 bytes, and the separator must fit in them"
            )

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.width}")


def write_token_files(
    df: DataFrame, path: str, layout: TokenFormat = TokenFormat()
) -> None:
    """Write the ``token_ids`` column to a new directory, as one flat file per partition.

    A null array is written as an empty document. The write fails if a token id is null, does not
    fit the token width, or equals the separator.
    """

    @F.arrow_udf("binary")
    def pack_tokens(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.flatten().cast(pa.from_numpy_dtype(layout.dtype)).to_numpy()
        if np.any(ids == layout.separator):
            raise ValueError("a document holds the separator")
        ends = np.cumsum(token_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [tokens.tobytes() for tokens in np.split(ids, ends)[:-1]], pa.binary()
        )

    # The text writer copies bytes unchanged and commits each file exactly once, even if tasks are
    # retried. Its line separator serves as the document separator.
    separator = layout.separator.to_bytes(layout.width, "little").decode("latin-1")
    writer = df.select(pack_tokens("token_ids").cast("string")).write
    writer.option("encoding", "ISO-8859-1").text(
        path, compression="none", lineSep=separator
    )


def _blocks(
    spark: SparkSession, path: str, layout: TokenFormat, block_tokens: int
) -> DataFrame:
    """List ``(file, file_tokens, block_start)``, repartitioned across tasks; opens no files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    num_tokens = F.expr(f"length div {layout.width}")
    blocks, count = materialize_with_count(
        files_df.filter(num_tokens > 0).select(
            F.col("path").alias("file"),
            num_tokens.alias("file_tokens"),
            F.explode(F.sequence(F.lit(0), num_tokens - 1, F.lit(block_tokens))).alias(
                "block_start"
            ),
        )
    )
    cores = spark.sparkContext.defaultParallelism
    return blocks.repartition(
        max(cores, math.ceil(count / BLOCKS_PER_TASK)), "file", "block_start"
    )


def _open(path: str) -> pa.NativeFile:
    """Open a file by the path Spark reports for it, which is not URI-escaped."""
    root_uri, relative_path = re.fullmatch(
        r"([^/]*(?://[^/]*)?/)(.*)", path, re.DOTALL
    ).groups()
    filesystem, base_path = FileSystem.from_uri(re.sub("^s3a:", "s3:", root_uri))
    return filesystem.open_input_file(f"{base_path.rstrip('/')}/{relative_path}")


def _with_document_ends(
    blocks: DataFrame, layout: TokenFormat, block_tokens: int
) -> DataFrame:
    """Add ``ends``: each block's separator offsets, plus EOF for an unterminated last document."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (file, file_tokens, start) in enumerate(
                zip(*batch.to_pydict().values())
            ):
                count = min(block_tokens, file_tokens - start)
                with _open(file) as source:
                    content = source.read_at(count * layout.width, start * layout.width)
                ids = np.frombuffer(content, layout.dtype, count)
                ends = start + np.flatnonzero(ids == layout.separator)
                if start + count == file_tokens and ids[-1] != layout.separator:
                    ends = np.append(ends, file_tokens)
                yield batch.slice(row, 1).append_column(
                    "ends", build_list_array(ends, [len(ends)])
                )

    return blocks.mapInArrow(scan_blocks, f"{blocks.schema.toDDL()}, ends array<long>")


def count_tokens(
    spark: SparkSession,
    path: str,
    layout: TokenFormat = TokenFormat(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(file, document, start, n_tokens, terminated)`` for each document under ``path``.

    ``document`` is the zero-based position within the file and ``start`` is the offset of the first
    token, so the result also serves as an index. Separators are not counted, and two consecutive
    separators delimit an empty document. Tokens after a file's last separator form a document with
    ``terminated`` set to false. Empty files yield no rows, and a truncated final token is ignored.

    Spark lists the files, and tasks read byte ranges through Arrow's filesystem API.
    """
    blocks = _blocks(spark, path, layout, block_tokens)
    ends_df = materialize(
        _with_document_ends(blocks, layout, block_tokens).filter(F.size("ends") > 0)
    )

    preceding = (
        Window.partitionBy("file")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = ends_df.select(
        "file",
        "block_start",
        F.coalesce(F.sum(F.size("ends")).over(preceding), F.lit(0)).alias(
            "earlier_documents"
        ),
        F.coalesce(F.max(F.element_at("ends", -1)).over(preceding), F.lit(-1)).alias(
            "earlier_end"
        ),
    )

    def build_document(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), "earlier_end") + 1
        return F.struct(
            (F.col("earlier_documents") + index).alias("document"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < F.col("file_tokens")).alias("terminated"),
        )

    joined_df = ends_df.join(offsets_df, ["file", "block_start"])
    return joined_df.select("file", F.inline(F.transform("ends", build_document)))
