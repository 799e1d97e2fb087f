"""A character-level BiLSTM-CRF span tagger for texts of any length.

The LSTM runs on overlapping windows, and each character takes its scores from the window that gives
it the most context. The CRF then decodes a single path through the whole text, so a span may cross
any number of windows and spans never overlap.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelwire.llm.common.adam import Adam
from reelwire.llm.common.batches import counts_to_offsets, concat_ranges, sanitize_text
from reelwire.llm.common.frames import bounded_sample
from reelwire.llm.common.words import encode_characters
from reelwire.llm.pii import crf, lstm
from reelwire.llm.pii.patterns import Span

# Number of characters scored per window, and number of context characters on each side.
CORE, CONTEXT = 208, 24
TRAINING_WINDOW = 96

_WINDOWS_PER_BATCH = 384
_SYMBOLS, _BLANK = 130, ord("\n")
# Clipping transitions lets emission scores alone rule out nearly all positions in ordinary text.
_MAX_TRANSITION_SCORE = 1.5


@dataclass(frozen=True)
class TaggerSettings:
    """Hyperparameters for training a tagger.

    At most ``max_windows`` training windows with a span are collected, and at most as many without.
    """

    max_windows: int = 20_000
    embedding: int = 8
    hidden: int = 16
    steps: int = 500
    batch_windows: int = 32
    learning_rate: float = 0.03
    seed: int = 0


def _encode_character(character: str) -> int:
    """Map a character to a case-insensitive symbol ID.

    All digits share one ID. Other non-ASCII characters are bucketed as whitespace, letter or other.
    """
    if character.isdigit():
        return ord("0")
    if character.isascii():
        return ord(character.lower())
    return ord(" ") if character.isspace() else 128 + character.isalpha()


def _sample_training_windows(labelled_df: DataFrame, limit: int) -> list[Row]:
    """Sample windows as ``(text, first, spans)``, where ``first`` is the offset in the full text."""
    offset, length = F.col("first"), F.length("text")

    def overlaps_window(span: Column) -> Column:
        overlaps = (F.greatest(span.start, offset) < span.end) & (
            span.start < offset + TRAINING_WINDOW
        )
        return overlaps & span.kind.isNotNull()

    windows = (
        labelled_df.select(sanitize_text("text").alias("text"), "spans")
        .filter(length > 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), length - 1, F.lit(TRAINING_WINDOW)))
        )
        .withColumn("text", F.substring("text", offset + 1, TRAINING_WINDOW))
        .withColumn("spans", F.filter("spans", overlaps_window))
    )
    has_spans = F.coalesce(F.size("spans") > 0, F.lit(False))
    strata = windows.filter(has_spans), windows.filter(~has_spans)
    return [
        row for stratum in strata for row in bounded_sample(stratum, limit).collect()
    ]


def _encode_windows(
    windows: list[Row], kinds: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol IDs and BIO tags, both with axes (position, window)."""
    padded = "".join(
        window.text.ljust(TRAINING_WINDOW, chr(_BLANK)) for window in windows
    )
    symbols = (
        encode_characters(padded, _encode_character).reshape(-1, TRAINING_WINDOW).T
    )
    tags = np.zeros(symbols.shape, np.intp)
    for i, window in enumerate(windows):
        for span in window.spans or ():
            start = span.start - window.first
            begin_tag = 1 + 2 * kinds.index(span.kind)
            tags[max(start, 0) : span.end - window.first, i] = begin_tag + 1
            if start >= 0:
                tags[start, i] = begin_tag
    return symbols, tags


def loss_gradients(
    weights: lstm.Weights, symbols: np.ndarray, tags: np.ndarray
) -> lstm.Weights:
    """Return the gradients of the CRF negative log-likelihood plus per-character cross-entropy."""
    scores, backprop = lstm.forward_with_backprop(weights, symbols)
    targets = (tags[:, None] == np.arange(scores.shape[1])[:, None]).astype(
        scores.dtype
    )
    d_scores, d_transitions = crf.nll_gradients(scores, weights["transitions"], targets)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    d_scores += exp_scores / exp_scores.sum(axis=1, keepdims=True) - targets
    return backprop(d_scores) | {"transitions": d_transitions}


@dataclass(frozen=True)
class Tagger:
    kinds: list[str]
    weights: lstm.Weights

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: TaggerSettings = TaggerSettings()
    ) -> "Tagger":
        """Train on ``text`` and ``spans``, an array of ``(kind, start, end)`` in code points.

        A null array is treated as empty. Spans that are empty or contain a null are ignored. Where
        spans overlap, the later one takes precedence. A tagger trained without any spans predicts
        none.
        """
        windows = _sample_training_windows(labelled_df, settings.max_windows)
        kinds = sorted({span.kind for window in windows for span in window.spans or ()})
        symbols, tags = _encode_windows(windows, kinds)

        rng = np.random.default_rng(settings.seed)
        n_tags = 1 + 2 * len(kinds)
        weights = lstm.init_weights(
            _SYMBOLS, settings.embedding, settings.hidden, n_tags, rng
        )
        transitions = weights["transitions"] = np.zeros((n_tags, n_tags), np.float32)
        optimiser = Adam(weights)
        for step in range(settings.steps if kinds else 0):
            batch = rng.integers(len(windows), size=settings.batch_windows)
            grads = loss_gradients(weights, symbols[:, batch], tags[:, batch])
            grad_norm = (
                1e-9 + sum(np.square(grad).sum() for grad in grads.values()) ** 0.5
            )
            learning_rate = settings.learning_rate * min(
                1, 2 - 2 * step / settings.steps
            )
            optimiser.step(
                {name: grad / grad_norm for name, grad in grads.items()}, learning_rate
            )
            transitions.clip(
                -_MAX_TRANSITION_SCORE, _MAX_TRANSITION_SCORE, out=transitions
            )
        return cls(kinds, weights)

    def _open_places(
        self, symbols: np.ndarray, core_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate positions that could belong to a span, and their emission scores."""
        margins = crf.dominance_margins(self.weights["transitions"])[1:, None]
        offsets = np.arange(-CONTEXT, CORE + CONTEXT)[:, None]
        positions, candidate_scores = [], []
        for starts in np.array_split(
            core_starts, 1 + len(core_starts) // _WINDOWS_PER_BATCH
        ):
            scores = lstm.tag_scores(self.weights, symbols[starts + offsets])[
                CONTEXT:-CONTEXT
            ]
            window, pos = np.nonzero(
                ((scores[:, 1:] + margins).max(axis=1) > scores[:, 0]).T
            )
            positions.append(starts[window] + pos)
            candidate_scores.append(scores[pos, :, window])
        return np.concatenate(positions), np.concatenate(candidate_scores)

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Predict the spans of each full text, in order, independently of the rest of the batch."""
        results: list[list[Span]] = [[] for _ in texts]
        if not self.kinds or not any(texts):
            return results
        lengths = np.array([len(text) for text in texts])
        n_windows = -(-lengths // CORE)
        widths = CONTEXT + n_windows * CORE
        starts = CONTEXT + counts_to_offsets(widths)[:-1]
        pad_char = chr(_BLANK)
        padded = [
            text.ljust(width, pad_char) for text, width in zip(texts, widths.tolist())
        ]
        symbols = encode_characters(
            "".join([pad_char * CONTEXT, *padded]), _encode_character
        )
        core_starts = np.repeat(starts, n_windows) + CORE * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )

        positions, scores = self._open_places(symbols, core_starts)
        text_ids = np.searchsorted(starts, positions, side="right") - 1
        in_text = positions < (starts + lengths)[text_ids]
        positions = positions[in_text]
        text_ids = text_ids[in_text]
        tags = crf.viterbi_decode(
            positions, scores[in_text], self.weights["transitions"]
        )

        in_span = tags > 0
        positions = positions[in_span]
        text_ids = text_ids[in_span]
        tags = tags[in_span]
        kinds = (tags - 1) // 2
        is_begin_tag = tags % 2 == 1
        is_start = (
            is_begin_tag
            | (np.diff(positions, prepend=-2) > 1)
            | (np.diff(kinds, prepend=-1) != 0)
        )
        positions -= starts[text_ids]
        for text_id, kind, start, last in np.c_[
            text_ids[is_start],
            kinds[is_start],
            positions[is_start],
            positions[np.roll(is_start, -1)],
        ].tolist():
            results[text_id].append((self.kinds[kind], start, last + 1))
        return results
