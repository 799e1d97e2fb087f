"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation confirms toxic texts but rarely labels the rest as non-toxic, so the classifier minimises
the non-negative PU risk (Kiryo et al., 2017). It treats all unlabelled texts as negatives,
subtracts the loss attributable to the positives among them, and constrains the result to be
non-negative, since a negative estimate indicates overfitting.

Sampling and feature counting run in Spark. Only a small set of discriminative features is
collected to the driver for training, and scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.llm.common.adam import Adam
from reelwire.llm.common.batches import (
    build_list_array,
    map_batches,
    map_texts,
    iter_text_slices,
    sanitize_text,
)
from reelwire.llm.common.frames import bounded_sample, temp_column_name
from reelwire.llm.common.linear import SparseMatrix, sigmoid
from reelwire.llm.common.words import Words, alphanumeric
from reelwire.operators.frames import with_column_no_inline
from reelwire.operators.ranking import keep_first
from reelwire.scratch import materialize_with_metrics

REJECT_THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6, 7)
_LOOKUP_BITS = 18


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. The three ``max_*`` limits bound memory usage during training.

    Attributes:
        max_toxic: Maximum number of confirmed toxic texts in the training sample.
        max_unlabelled: Maximum number of unlabelled texts sampled from the whole corpus.
        max_features: Maximum number of word and stem features.
        min_precision: Minimum estimated fraction of toxic texts among those containing a feature.
        sparsity: L1 regularisation strength, scaled down as the number of toxic examples grows.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 50_000
    max_features: int = 2_000
    min_precision: float = 0.5
    sparsity: float = 0.005
    steps: int = 300
    learning_rate: float = 0.1


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every word and each of its stems."""
    word_counts = np.diff(words.bounds())
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    indices, hashes = [text_indices], [words.hashes()]
    for length in STEM_LENGTHS:
        long_enough = words.ends - words.starts >= length
        indices.append(text_indices[long_enough])
        hashes.append(~words.hashes(length)[long_enough])
    return np.concatenate(indices), np.concatenate(hashes).view(np.int64)


def _build_feature_matrix(texts: list[str], features: np.ndarray) -> SparseMatrix:
    """Build a log-scaled, length-normalised term frequency matrix. ``features`` must be sorted."""
    words = Words.of(texts, alphanumeric)
    text_indices, hashes = _features(words)
    mask = (1 << _LOOKUP_BITS) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[features & mask] = True
    candidates = np.flatnonzero(prefilter[hashes & mask])
    col_indices = np.searchsorted(features, hashes[candidates]).clip(
        max=len(features) - 1
    )
    flat_indices = (text_indices[candidates] * len(features) + col_indices)[
        features[col_indices] == hashes[candidates]
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, len(features))
    values = np.log2(1 + counts) / np.log10(10 + np.diff(words.bounds())[rows] / 10)
    return SparseMatrix((len(texts), len(features)), rows, columns, values)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per batch, for toxic and unlabelled texts."""
    for batch in batches:
        for is_toxic in (True, False):
            label_mask = pc.equal(batch["toxic"], is_toxic)
            doc_features = []
            for texts in iter_text_slices(batch["text"].filter(label_mask)):
                text_indices, hashes = _features(Words.of(texts, alphanumeric))
                _, unique_indices = np.unique(hashes + text_indices, return_index=True)
                doc_features.append(hashes[unique_indices])
            features, counts = np.unique(
                np.concatenate(doc_features), return_counts=True
            )
            columns = [features, counts * is_toxic, counts * (not is_toxic)]
            yield pa.record_batch(columns, ["feature", "toxic", "unlabelled"])


def _select_features(
    sample: DataFrame,
    toxic_per_unlabelled: float,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic texts."""
    observed = F.col("toxic")
    # Toxic texts are part of the corpus, so they set a lower bound on a feature's corpus frequency.
    expected = F.greatest(F.col("unlabelled") * toxic_per_unlabelled, observed * prior)
    top_features = (
        map_batches(
            sample,
            _count_document_frequencies,
            "feature long, toxic long, unlabelled long",
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
        .filter(
            (observed > 1) & (observed * prior >= expected * settings.min_precision)
        )
        .orderBy(
            F.desc(observed * F.log(observed / expected) - observed + expected),
            "feature",
        )
        .limit(settings.max_features)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def risk_gradients(
    margins: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the sigmoid-loss PU risk with respect to each example's margin.

    If the estimated negative-class risk is below zero, the gradient pushes it back to zero instead.
    """
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = ~is_toxic / (~is_toxic).sum() - positive_weights
    scores = sigmoid(margins)
    overfitted = np.sum(negative_weights * scores) < 0
    return (
        scores
        * (1 - scores)
        * (-negative_weights if overfitted else negative_weights - positive_weights)
    )


def _minimise_risk(
    examples: SparseMatrix,
    is_toxic: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    weights = np.zeros(examples.shape[1])
    bias = np.array([_log_odds(prior)])
    optimiser = Adam({"weights": weights, "bias": bias})
    l1_penalty = settings.sparsity * prior / np.sqrt(is_toxic.sum())
    for _ in range(settings.steps):
        margin_grads = risk_gradients(examples.margins(weights) + bias, is_toxic, prior)
        gradients = {
            "weights": examples.gradient(margin_grads) + l1_penalty,
            "bias": margin_grads.sum(),
        }
        optimiser.step(gradients, settings.learning_rate)
        # Clip weights at zero so that benign words cannot offset toxic ones.
        np.maximum(weights, 0, out=weights)
    return weights, bias.item()


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _sample_training_texts(
    docs: DataFrame, toxic_ids: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    def sample_ids(df: DataFrame, size: int, label: bool) -> DataFrame:
        ids = bounded_sample(df.select("doc_id").dropna(), size)
        return ids.withColumn("toxic", F.lit(label))

    ids = sample_ids(toxic_ids, settings.max_toxic, True).union(
        sample_ids(docs, settings.max_unlabelled, False)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return keep_first(texts, ["doc_id", "toxic"], ["text"]).withColumn(
        "text", sanitize_text("text")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the words and word stems of a whole text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on a corpus and the ``doc_id`` values of its confirmed toxic documents.

        ``prior`` is the fraction of the corpus that is toxic. IDs are deduplicated and null IDs are
        ignored. If there are no confirmed documents, the model predicts the prior for every text.
        """
        if not 0 < prior < 1:
            raise ValueError("the prior must lie between 0 and 1")
        sample, counts = materialize_with_metrics(
            _sample_training_texts(docs, toxic_ids, settings),
            toxic=F.count_if("toxic"),
            unlabelled=F.count_if(~F.col("toxic")),
        )
        if not counts["toxic"]:
            return cls(np.zeros(0, np.int64), np.zeros(0), _log_odds(prior))
        features = _select_features(
            sample, counts["toxic"] / counts["unlabelled"], prior, settings
        )

        def encode_texts(texts: list[str]) -> pa.Array:
            matrix = _build_feature_matrix(texts, features)
            entries = pa.StructArray.from_arrays(
                [matrix.columns, matrix.values], ["column", "value"]
            )
            return build_list_array(
                entries, np.bincount(matrix.rows, minlength=len(texts))
            )

        entries_col = map_texts(
            "text", encode_texts, "array<struct<column: long, value: double>>"
        )
        table = sample.select("doc_id", "toxic", entries_col.alias("entries")).toArrow()
        table = table.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        sparse_rows = table["entries"].combine_chunks()
        examples = SparseMatrix(
            (len(table), len(features)),
            pc.list_parent_indices(sparse_rows).to_numpy(),
            *(field.to_numpy() for field in sparse_rows.flatten().flatten()),
        )
        return cls(
            features,
            *_minimise_risk(examples, table["toxic"].to_numpy(), prior, settings),
        )

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on ``(doc_id, toxic)`` labels for a random sample of the corpus.

        Rows with ``toxic`` = 1 are the positive examples. Rows with 0 are only used to estimate the
        prior, with Laplace smoothing. Null labels are ignored.
        """
        is_toxic = F.col("toxic") == 1
        toxic_count, labelled_count = labels.agg(
            F.count_if(is_toxic), F.count("toxic")
        ).first()
        return cls.fit(
            docs,
            labels.filter(is_toxic),
            (toxic_count + 1) / (labelled_count + 2),
            settings,
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return a score from 0 to 1 (most likely toxic). Null or empty text scores lowest."""
        features = self.features
        weights = self.weights
        bias = self.bias

        def score_batch(texts: list[str]) -> pa.Array:
            return pa.array(
                sigmoid(_build_feature_matrix(texts, features).margins(weights) + bias)
            )

        return map_texts(text, score_batch, "double")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Return the rows scoring below ``threshold`` unchanged, including duplicates."""
        score_col = temp_column_name()
        scored = with_column_no_inline(docs, score_col, self.score())
        return scored.filter(F.col(score_col) < threshold).drop(score_col)
