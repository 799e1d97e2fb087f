"""Benchmark decontamination by approximate matching of benchmark items against a corpus.

Texts are compared word by word, ignoring case and punctuation. An item matches a text if some span
is within the item's budget of word edits. When an item is split into ``budget + 1`` pieces, any
match contains at least one piece unchanged. Exact piece hits therefore give all candidate
positions, and Myers' bit-parallel algorithm (1999) computes the edit distance only around those.

The benchmark is sent to tasks in size-limited blocks, and the corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.llm.common.batches import map_texts
from reelwire.llm.common.words import HASH_STEP, Words, alphanumeric
from reelwire.operators.frames import union_all
from reelwire.scratch import materialize

ERROR_PERCENT = 20
BLOCK_BYTES = 8 << 20

# Maximum number of leading words in a piece's lookup key. Truncating the key loses no candidates.
_KEY_WORDS = 8
_LOOKUP_SHIFT = np.uint64(64 - 22)
_FIELDS = ("item_id", "item_words", "edits", "start", "end")
_MATCHES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _FIELDS]))
_MATCHES_DDL = f"array<struct<{', '.join(f'{name}: long' for name in _FIELDS)}>>"


def find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of ``text`` closest to ``pattern``.

    Ties go to the earliest end. The current column of the edit distance matrix is stored as two
    bit vectors marking the rows with positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    edits = len(pattern)
    best = edits, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        edits += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = diag_zero & horiz_pos << 1 & all_rows_mask
        if edits < best[0]:
            best = edits, end
    return best


def _hash_ngrams(word_hashes: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Return the n-gram hashes at every position, as one array per n from 1 to ``max_length``."""
    ngrams = [word_hashes]
    while len(ngrams) < max_length:
        ngrams.append(ngrams[-1][:-1] * HASH_STEP + word_hashes[len(ngrams) :])
    return ngrams


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: list[int]
    budget: int

    def best_match(
        self, word_hashes: np.ndarray, candidate_starts: np.ndarray
    ) -> tuple[int, int, int] | None:
        """Return the best ``(edits, start, end)`` near the candidates, or None if over budget."""
        starts = np.maximum(candidate_starts - self.budget, 0)
        ends = candidate_starts + len(self.words) + self.budget
        has_gap = starts[1:] > ends[:-1]
        best = self.budget + 1, 0, 0
        for start, end in zip(starts[np.r_[True, has_gap]], ends[np.r_[has_gap, True]]):
            window = word_hashes[start:end].tolist()
            edits, match_end = find_best_match_end(self.words, window)
            if edits < best[0]:
                _, length = find_best_match_end(
                    self.words[::-1], window[:match_end][::-1]
                )
                best = edits, start + match_end - length, start + match_end
        return best if best[0] <= self.budget else None


class _PieceIndex:
    """Hash index of the pieces in a block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str]], error_percent: int):
        self._items: list[_BenchmarkItem] = []
        self._pieces: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._lengths: set[int] = set()
        for item_id, text in items:
            word_hashes = Words.of([text], alphanumeric).hashes()
            if len(word_hashes):
                self._add(item_id, word_hashes, len(word_hashes) * error_percent // 100)
        self._in_use = np.zeros(1 << 64 - int(_LOOKUP_SHIFT), bool)
        self._in_use[np.array(list(self._pieces), np.uint64) >> _LOOKUP_SHIFT] = True

    def _add(self, item_id: int | None, word_hashes: np.ndarray, budget: int) -> None:
        ngrams = _hash_ngrams(word_hashes, _KEY_WORDS)
        for start, end in pairwise(
            len(word_hashes) * i // (budget + 1) for i in range(budget + 2)
        ):
            length = min(end - start, _KEY_WORDS)
            self._lengths.add(length)
            self._pieces[int(ngrams[length - 1][start])].append(
                (len(self._items), start)
            )
        self._items.append(_BenchmarkItem(item_id, word_hashes.tolist(), budget))

    def _origins(
        self, word_hashes: np.ndarray
    ) -> Iterator[tuple[_BenchmarkItem, np.ndarray]]:
        """Yield each item with a piece in the text, along with its sorted candidate starts."""
        ngrams = _hash_ngrams(word_hashes, max(self._lengths, default=0))
        hits: dict[int, list[int]] = defaultdict(list)
        for length in self._lengths:
            candidates = np.flatnonzero(
                self._in_use[ngrams[length - 1] >> _LOOKUP_SHIFT]
            )
            for position, piece_hash in zip(
                candidates.tolist(), ngrams[length - 1][candidates].tolist()
            ):
                hits[piece_hash].append(position)
        hits_by_item = defaultdict(list)
        for piece_hash, positions in hits.items():
            for item_index, offset in self._pieces.get(piece_hash, ()):
                hits_by_item[item_index].append((positions, offset))
        for item_index, item_hits in sorted(hits_by_item.items()):
            candidate_starts = [
                np.subtract(positions, offset) for positions, offset in item_hits
            ]
            yield self._items[item_index], np.unique(np.concatenate(candidate_starts))

    def matches(self, texts: list[str]) -> pa.Array:
        words = Words.of(texts, alphanumeric)
        hashes = words.hashes()
        results = [[] for _ in texts]
        for text_index, (text_start, text_end) in enumerate(pairwise(words.bounds())):
            for item, candidate_starts in self._origins(hashes[text_start:text_end]):
                if match := item.best_match(
                    hashes[text_start:text_end], candidate_starts
                ):
                    edits, start, end = match
                    span = (
                        words.starts[text_start + start],
                        words.ends[text_start + end - 1],
                    )
                    start, end = np.subtract(span, words.text_starts[text_index])
                    results[text_index].append(
                        (item.item_id, len(item.words), edits, start, end)
                    )
        return pa.array(results, _MATCHES_TYPE)


def _split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split distinct items into blocks of up to ``block_bytes``, plus each block's longest item."""
    items = materialize(
        items.select("item_id", "text").dropna(subset=["text"]).distinct()
    )
    size = F.octet_length("text") + 8
    n_blocks = max(1, math.ceil((items.agg(F.sum(size)).first()[0] or 0) / block_bytes))
    while n_blocks > 1:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(size) - F.max(size)).alias("bytes")
        )
        if block_sizes.filter(F.col("bytes") > block_bytes).isEmpty():
            return [items.filter(block_id == i) for i in range(n_blocks)]
        n_blocks *= 2
    return [items]


def _match_block(block: DataFrame, error_percent: int) -> Column:
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    return map_texts(
        "text", _PieceIndex(block.collect(), error_percent).matches, _MATCHES_DDL
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id, item_words, edits, start, end)`` per item found in a document.

    An item's edit budget is ``error_percent`` percent of its word count, rounded down. ``start``
    and ``end`` (exclusive) are the code point offsets of the closest span, with ties broken by
    earliest end and then shortest length. Documents and items without words never match. Items are
    deduplicated but documents are not, and null ids are preserved.
    """
    blocks = _split_item_blocks(items, block_bytes)
    matches = (
        docs.select("doc_id", F.inline(_match_block(block, error_percent)))
        for block in blocks
    )
    return (
        next(matches)
        if len(blocks) == 1
        else union_all([materialize(df) for df in matches])
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would match, leaving the others unchanged."""
    for block_index, block in enumerate(_split_item_blocks(items, block_bytes)):
        # Materialize between blocks so that only one block is in memory at a time.
        docs = materialize(docs) if block_index else docs
        docs = docs.filter(F.size(_match_block(block, error_percent)) == 0)
    return docs
