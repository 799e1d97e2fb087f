"""Scan for secrets, using a random forest to filter out false positives.

The forest is trained with MLlib and compiled to a single SQL expression, so a scan is one pass of
built-in functions, with no shuffle and no Python on the executors.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.llm.common.frames import bounded_sample, temp_column_name
from reelwire.llm.secrets.candidates import (
    DICTIONARY,
    CANDIDATE_PATTERN,
    candidates,
    features,
)
from reelwire.operators.frames import with_column_no_inline
from reelwire.scratch import materialize_with_count

REDACTION_MARKER = "[SECRET]"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings. Training uses at most ``max_findings`` distinct findings."""

    max_findings: int = 20_000
    trees: int = 21
    depth: int = 9
    dictionary: Sequence[str] = DICTIONARY
    seed: int = 0


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of an MLlib debug string to SQL over the feature array ``x``."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(x[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


@dataclass(frozen=True)
class SecretScanner:
    """Score each candidate by the fraction of trees that classify it as a secret."""

    trees: Sequence[str]
    dictionary: Sequence[str] = DICTIONARY
    accept_from: float = 0.5

    @classmethod
    def fit(
        cls, findings: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> "SecretScanner":
        """Train on ``(candidate, before, after, path, is_secret)``, e.g. reviewed ``scan`` output.

        Unlabelled findings are ignored. If none are labelled, the scanner flags every candidate.
        """
        input_cols = ["candidate", "before", "after", "path"]
        labelled_df = findings.select(*input_cols, "is_secret").dropna(
            subset=["is_secret"]
        )
        train_df, count = materialize_with_count(
            bounded_sample(labelled_df, settings.max_findings).select(
                features(F.struct(*input_cols), settings.dictionary).alias("x"),
                F.col("is_secret").cast("double").alias("label"),
            )
        )
        if not count:
            return cls(["1"], settings.dictionary)
        forest = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.depth,
            featureSubsetStrategy="onethird",
            minInstancesPerNode=3,
            seed=settings.seed,
        ).fit(train_df.coalesce(1).withColumn("features", array_to_vector("x")))
        tree_dumps = [tree.toDebugString.splitlines()[1:] for tree in forest.trees]
        return cls(
            [_tree_to_sql(iter(lines)) for lines in tree_dumps], settings.dictionary
        )

    def _with_candidates(
        self, docs: DataFrame, path: Column | None, output_col: str
    ) -> DataFrame:
        """Add an array column of each document's candidates, with ``score`` and ``is_secret``."""
        candidates_col = temp_column_name()
        features_col = temp_column_name()
        candidates_expr = candidates(
            F.col("text"), F.lit(None) if path is None else path
        )
        votes = F.expr(f"transform({features_col}, x -> {' + '.join(self.trees)})")

        def classify(candidate: Column, vote_count: Column) -> Column:
            score = vote_count / len(self.trees)
            scored = candidate.withField("score", score)
            return scored.withField("is_secret", score >= self.accept_from)

        vectors = F.transform(
            candidates_col, lambda candidate: features(candidate, self.dictionary)
        )
        docs = with_column_no_inline(docs, candidates_col, candidates_expr).withColumn(
            features_col, vectors
        )
        return with_column_no_inline(
            docs, output_col, F.zip_with(candidates_col, votes, classify)
        ).drop(candidates_col, features_col)

    def scan(self, docs: DataFrame, path: Column | None = None) -> DataFrame:
        """Return ``doc_id``, the ``candidates`` fields, ``score`` and ``is_secret`` per candidate.

        ``path`` is the document's source path. Null or empty text yields no candidates. Duplicate
        documents are reported once per occurrence.
        """
        findings_col = temp_column_name()
        return self._with_candidates(docs, path, findings_col).select(
            "doc_id", F.inline(findings_col)
        )

    def redact(
        self,
        docs: DataFrame,
        path: Column | None = None,
        marker: str = REDACTION_MARKER,
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``marker``, preserving other content and nulls."""

        def redact_segment(gap: Column, finding: Column) -> Column:
            replacement = F.when(finding["is_secret"], marker).otherwise(
                finding["candidate"]
            )
            return F.concat_ws("", gap, replacement)

        findings_col = temp_column_name()
        redacted = F.array_join(
            F.zip_with(
                F.split("text", CANDIDATE_PATTERN), findings_col, redact_segment
            ),
            "",
        )
        text = F.when(
            F.exists(findings_col, lambda finding: finding["is_secret"]), redacted
        )
        scored_df = self._with_candidates(docs, path, findings_col)
        return scored_df.withColumn("text", text.otherwise(F.col("text"))).drop(
            findings_col
        )
