"""BPE encoding and decoding of DataFrame columns, in a single pass without a shuffle."""

import os
from array import array
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.llm.bpe.splitting import pretokenize
from reelwire.llm.bpe.vocabulary import Vocabulary
from reelwire.llm.common.batches import build_list_array, map_texts
from reelwire.llm.common.frames import temp_column_name
from reelwire.operators.frames import with_column_no_inline

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the vocabulary in RANK_FILE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 150
_SLICE_BYTES = 1 << 20


class _Encoder:
    """Per-task encoder that caches token ids by piece."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self._vocabulary = vocabulary
        self._pattern = pattern
        self._ids: dict[str, bytes] = {}
        self._cached_bytes = 0

    def _learn(self, pieces: set[str]) -> None:
        """Encode and cache pieces in sorted order, reusing table entries for common prefixes."""
        previous_bytes, last_tokens = b"", []
        for piece in sorted(pieces):
            piece_bytes = piece.encode()
            del last_tokens[common_prefix_length(previous_bytes, piece_bytes) :]
            self._vocabulary.extend(last_tokens, piece_bytes)
            self._ids[piece] = array(
                "i", self._vocabulary.encoding(last_tokens)
            ).tobytes()
            self._cached_bytes += (
                _CACHE_ENTRY_BYTES + len(piece_bytes) + len(self._ids[piece])
            )
            previous_bytes = piece_bytes

    def __call__(self, texts: list[str]) -> pa.Array:
        if self._cached_bytes > CACHE_BYTES:
            self._ids, self._cached_bytes = {}, 0
        pieces_per_text = [pretokenize(self._pattern, text) for text in texts]
        self._learn(set(chain.from_iterable(pieces_per_text)).difference(self._ids))
        packed_ids = [
            b"".join(map(self._ids.__getitem__, pieces)) for pieces in pieces_per_text
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return build_list_array(
            ids, [len(text_ids) // ids.itemsize for text_ids in packed_ids]
        )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        ranks = range(max(vocabulary.tokens) + 1)
        self._tokens = pa.array(map(vocabulary.tokens.get, ranks), pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        token_lists = build_list_array(
            tokens, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix."""
    length = 0
    for x, y in zip(a, b):
        if x != y:
            break
        length += 1
    return length


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by a vocabulary and a pre-tokenization pattern.

    The pattern must have no capture groups, and its matches must cover the whole text. Each match
    is encoded independently. Special tokens are unsupported and are encoded as ordinary text.
    """

    vocabulary: Vocabulary
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Read a local rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Vocabulary.read(path or Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE),
            pattern,
        )

    def token_ids(self, text: str | Column) -> Column:
        """Encode a text column as token ids. Null text yields an empty array."""
        return map_texts(
            text, _Encoder(self.vocabulary, self.pattern), "array<int>", _SLICE_BYTES
        )

    def decoded(self, token_ids: str | Column) -> Column:
        """Decode token ids to bytes. A null array, or any null or unknown id, yields null."""
        decoder = _Decoder(self.vocabulary)

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return decoder(id_lists)

        return decode_batch(token_ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode then decode ``text``, setting ``token_ids``, ``n_tokens`` and ``decoded``."""
        encoder = _Encoder(self.vocabulary, self.pattern)
        decoder = _Decoder(self.vocabulary)

        def encode_and_decode(texts: list[str]) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "bytes"])

        return_type = "struct<ids: array<int>, bytes: binary>"
        temp_col = temp_column_name()
        result = map_texts("text", encode_and_decode, return_type, _SLICE_BYTES)
        docs = with_column_no_inline(docs, temp_col, result)
        ids = docs[temp_col]["ids"]
        decoded = docs[temp_col]["bytes"]
        output_cols = {
            "token_ids": ids,
            "n_tokens": F.size(ids).cast("long"),
            "decoded": decoded,
        }
        return docs.withColumns(output_cols).drop(temp_col)
