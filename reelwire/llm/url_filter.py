"""URL filtering with allow/block rules and a classifier fallback for unmatched URLs.

The model is a logistic regression on hashed character n-grams of host and path, trained on a small
labelled table. Classification is a single pass with no shuffle, so host skew does not affect it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.functions.arrays import bind_once, literal_array
from reelwire.llm.common.adam import Adam
from reelwire.llm.common.batches import map_texts
from reelwire.llm.common.frames import bounded_sample
from reelwire.llm.common.linear import SparseMatrix, sigmoid
from reelwire.llm.common.words import HASH_STEP, encode_characters, mix64
from reelwire.schemas import STRING, schema

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = schema(host=STRING, path=STRING, verdict=STRING)


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


@dataclass(frozen=True)
class UrlSettings:
    """Training hyperparameters. At most ``max_examples`` distinct labelled URLs are collected."""

    max_examples: int = 5_000
    gram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    hash_bits: int = 18
    decay: float = 1e-6
    steps: int = 100
    learning_rate: float = 0.3


def url_host(url: str | Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and lowercase A-Z."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _format_address(host: Column, path: Column) -> Column:
    """Format as ``#host##path#``. The ``#`` delimiter is safe because neither can contain it."""
    return F.concat(F.lit("#"), host, F.lit("##"), path, F.lit("#"))


def _build_ngram_matrix(addresses: list[str], settings: UrlSettings) -> SparseMatrix:
    """Hash host and path n-grams separately, scaling each segment to roughly unit L2 norm."""
    characters = encode_characters("".join(addresses), ord).astype(np.uint64)
    segment_ids = (np.cumsum(characters == ord("#")) - 1) // 2
    hashes = (1 + segment_ids % 2).astype(np.uint64)
    ngram_segments = []
    columns = []
    for length in range(1, max(settings.gram_lengths) + 1):
        last_chars = characters[length - 1 :]
        hashes = mix64(hashes[: len(last_chars)] * HASH_STEP + last_chars)
        if length in settings.gram_lengths:
            valid_starts = np.flatnonzero(
                segment_ids[: len(last_chars)] == segment_ids[length - 1 :]
            )
            ngram_segments.append(segment_ids[valid_starts])
            columns.append(hashes[valid_starts] >> np.uint64(64 - settings.hash_bits))
    ngram_segments = np.concatenate(ngram_segments)
    shape = (len(addresses), 1 << settings.hash_bits)
    values = np.bincount(ngram_segments)[ngram_segments] ** -0.5
    return SparseMatrix(
        shape, ngram_segments // 2, np.concatenate(columns).astype(np.intp), values
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model that predicts the probability that a URL should be blocked."""

    weights: np.ndarray
    bias: float
    settings: UrlSettings

    @classmethod
    def fit(
        cls, labelled_urls: DataFrame, settings: UrlSettings = UrlSettings()
    ) -> "UrlModel":
        """Train on ``(url, verdict)`` rows.

        Examples are deduplicated by host, path and verdict. Verdicts other than allow and block
        are ignored. If there are no examples, the model always predicts 0.5.
        """
        address = _format_address(url_host("url"), url_path("url")).alias("address")
        valid_df = labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
            address, "verdict"
        )
        rows = bounded_sample(valid_df, settings.max_examples).collect()
        examples = _build_ngram_matrix([row.address for row in rows], settings)
        labels = np.array([row.verdict == BLOCK for row in rows], float)

        weights = np.zeros(examples.shape[1])
        bias = np.zeros(1)
        optimiser = Adam({"weights": weights, "bias": bias})
        for _ in range(settings.steps if rows else 0):
            margin_grads = (sigmoid(examples.margins(weights) + bias) - labels) / len(
                rows
            )
            weight_grads = examples.gradient(margin_grads) + settings.decay * weights
            optimiser.step(
                {"weights": weight_grads, "bias": margin_grads.sum()},
                settings.learning_rate,
            )
        return cls(weights, bias.item(), settings)

    def block_chance(self, host: Column, path: Column) -> Column:
        weights = self.weights
        bias = self.bias
        settings = self.settings

        def score_batch(addresses: list[str]) -> pa.Array:
            return pa.array(
                sigmoid(
                    _build_ngram_matrix(addresses, settings).margins(weights) + bias
                )
            )

        return map_texts(_format_address(host, path), score_batch, "double")


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, the longest matching ``rule``, and its ``verdict``.

    Host and path are empty if the URL is null or has no ``://``. Rule and verdict are null if no
    rule matches. Block rules win ties on length. Existing columns with these names are overwritten.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rules_array = literal_array(
        [vars(rule) | {"host": rule.host.lower()} for rule in sorted_rules],
        _RULE_SCHEMA,
    )
    dot = F.lit(".")

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(dot, "host").endswith(F.concat(dot, rule["host"]))
        return host_matches & F.col("path").startswith(rule["path"])

    longest_match = F.get(F.filter(rules_array, matches_url), 0)
    return pages.withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    ).withColumns(
        {
            "rule": bind_once(
                longest_match, lambda rule: F.concat(rule["host"], rule["path"])
            ),
            "verdict": longest_match["verdict"],
        }
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules`` and add the model's ``block_chance``, the fallback if no rule matches.

    Every row gets a verdict, including duplicates and rows without a URL.
    """
    model_verdict = F.when(F.col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return (
        apply_rules(pages, rules)
        .withColumn("block_chance", model.block_chance(F.col("host"), F.col("path")))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
    )
