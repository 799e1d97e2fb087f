"""Vectorized word segmentation and hashing for batches of texts."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reelwire.llm.common.batches import counts_to_offsets

# A normalizer maps word separators to 0 and other characters to a positive code, which equivalent
# characters share. Codes of STANDALONE_FLAG or above mark single-character words.
CharNormalizer = Callable[[str], int]
STANDALONE_FLAG = 1 << 21

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def spaced(character: str) -> int:
    """Normalize a character, treating ASCII whitespace as a separator and lowercasing only A-Z."""
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def alphanumeric(character: str) -> int:
    """Normalize a character so that words are case-folded runs of letters, marks and digits.

    Wide East Asian characters are treated as single-character words.
    """
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    return ord(character.casefold()[0]) + STANDALONE_FLAG * (
        unicodedata.east_asian_width(character) == "W"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def encode_characters(text: str, encode_char: Callable[[str], int]) -> np.ndarray:
    """Map each character through ``encode_char``, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        encode_char(chr(point)) for point in distinct_points.tolist()
    ]
    return lookup[code_points]


@dataclass(frozen=True)
class Words:
    """Ordered word spans for a list of texts, as character offsets into the concatenated texts."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    character_sums: np.ndarray

    @classmethod
    def of(cls, texts: list[str], normalizer: CharNormalizer) -> "Words":
        codes = encode_characters("\n".join(["", *texts, ""]), normalizer)
        is_word_char = codes > 0
        is_joinable = is_word_char & (codes < STANDALONE_FLAG)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1

        # A word's hash is built by summing the hashes of its (position in word, character) pairs.
        terms = np.arange(len(codes))
        terms -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)]))
        terms <<= 22
        terms += codes
        prefix_sums = np.cumsum(mix64(terms.view(np.uint64)))
        return cls(
            1 + counts_to_offsets([len(text) + 1 for text in texts]),
            starts,
            ends,
            prefix_sums,
        )

    def bounds(self) -> np.ndarray:
        """Return the index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_chars`` characters."""
        ends = (
            self.ends
            if max_chars is None
            else np.minimum(self.ends, self.starts + max_chars)
        )
        return mix64(
            self.character_sums[ends - 1] - self.character_sums[self.starts - 1]
        )
