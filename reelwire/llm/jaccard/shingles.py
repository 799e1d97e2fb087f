"""Represent documents as sets of word shingles, each stored as a 64-bit hash."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwire.llm.common.batches import (
    build_list_array,
    map_texts,
    counts_to_offsets,
    concat_ranges,
)
from reelwire.llm.common.words import HASH_STEP, Words, mix64, spaced

# Margin, in percentage points, added to the probe sampling rate. The base rate is the largest
# share of a document's shingles that can be missing from a matching document.
_SPARE_PROBES = 12


def _hash_sets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each set, as two rows of longs."""
    digests = [
        hashlib.sha256(shingles[a:b]).digest()[:16]
        for a, b in pairwise(counts_to_offsets(sizes))
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their shingle sets' Jaccard similarity is at least ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null text or one without words yields the
    empty set, which matches nothing.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percent must be from 1 to 100"
            )

    def _sets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles, concatenated, and the size of each set."""
        words = Words.of(texts, spaced)
        hashes = np.append(words.hashes(), np.uint64(0))
        bounds = words.bounds()
        counts = np.maximum(
            np.diff(bounds) - self.shingle_words + 1, np.diff(bounds) > 0
        )
        starts = concat_ranges(bounds[:-1], counts)
        text_ends = np.repeat(bounds[1:], counts)
        shingles = hashes[starts]
        for pos in range(1, self.shingle_words):
            shingles *= HASH_STEP
            shingles += hashes[np.where(starts + pos < text_ends, starts + pos, -1)]
        mix64(shingles)

        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets])

    def shingles(self, text_col: str) -> Column:
        def compute_shingles(texts: list[str]) -> pa.Array:
            shingles, sizes = self._sets(texts)
            return build_list_array(shingles.view(np.int64), sizes)

        return map_texts(text_col, compute_shingles, "array<long>")

    def summary(self, text_col: str) -> Column:
        """Return the set's ``size`` and the two halves of its digest, ``mark`` and ``check``."""

        def compute_summaries(texts: list[str]) -> pa.Array:
            shingles, sizes = self._sets(texts)
            fields = [sizes, *_hash_sets(shingles, sizes)]
            return pa.StructArray.from_arrays(fields, ["size", "mark", "check"])

        return map_texts(
            text_col, compute_summaries, "struct<size: long, mark: long, check: long>"
        )

    def probes(self, text_col: str) -> Column:
        """Return the set's ``mark`` and its ``probes``, the 48-bit hash prefixes below a threshold.

        Sampling depends only on the shingle's hash, so it is consistent across documents.
        """
        threshold = (100 - self.percent + _SPARE_PROBES) * 2**48 // 100

        def compute_probes(texts: list[str]) -> pa.Array:
            shingles, sizes = self._sets(texts)
            prefixes = (shingles >> np.uint64(16)).view(np.int64)
            mask = prefixes < threshold
            probes = build_list_array(
                prefixes[mask],
                np.diff(counts_to_offsets(mask)[counts_to_offsets(sizes)]),
            )
            set_hashes, _ = _hash_sets(shingles, sizes)
            return pa.StructArray.from_arrays([set_hashes, probes], ["mark", "probes"])

        return map_texts(
            text_col, compute_probes, "struct<mark: long, probes: array<long>>"
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return F.ceil(size * self.percent / 100)
