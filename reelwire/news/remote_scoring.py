"""Text scoring through a model's HTTP endpoint."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelwire import scratch
from reelwire.functions.text import is_blank
from reelwire.news.scoring import NEUTRAL_SCORE, SCORE_COLUMN
from reelwire.operators.ranking import keep_first, add_global_row_number
from reelwire.operators.skew import lookup_join
from reelwire.schemas import DOUBLE, STRING, schema
from reelwire.sources.http import (
    MIN_ERROR_STATUS,
    USER_AGENT,
    Request,
    Transport,
    network_transport,
)
from reelwire.sources.tables import Table

RESPONSE_SCHEMA = schema(text_hash=STRING, sentiment_score=DOUBLE, error=STRING)
_RESPONSE_ARROW_SCHEMA = to_arrow_schema(RESPONSE_SCHEMA)

# HTTP statuses that indicate an invalid payload rather than a service failure.
_REJECTION_STATUSES = (400, 413, 422)


class TextsRejectedError(Exception):
    """The endpoint rejected the texts; retrying the same request will not succeed."""


@dataclass(frozen=True)
class JsonEndpoint:
    """An endpoint that accepts a POST of ``{"texts": [...]}`` and returns ``{"scores": [...]}``."""

    url: str
    transport: Transport = network_transport
    headers: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, texts: list[str]) -> list[float]:
        headers = {
            "User-Agent": USER_AGENT,
            "Content-Type": "application/json",
            **self.headers,
        }
        body = json.dumps({"texts": texts}).encode()
        response = self.transport(Request(self.url, headers, body=body))
        if response.status >= MIN_ERROR_STATUS:
            error_cls = (
                TextsRejectedError
                if response.status in _REJECTION_STATUSES
                else ConnectionError
            )
            raise error_cls(f"HTTP {response.status}")
        return json.loads(response.body)["scores"]


def _validate_score(score: object) -> tuple[float | None, str | None]:
    if isinstance(score, int | float) and 0 <= score <= 1:
        return float(score), None
    return None, f"score {score!r} is not within [0, 1]"


@dataclass(frozen=True)
class ModelClient:
    """A client that Spark tasks use to call the endpoint in batches, with retries."""

    endpoint: Callable[[list[str]], list[float]]
    texts_per_call: int = 64
    attempts: int = 3
    backoff_seconds: float = 1.0

    def ask(self, texts: list[str]) -> list[tuple[float | None, str | None]]:
        """Return ``(score, error)`` per text, bisecting rejected batches to isolate invalid texts."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                scores = self.endpoint(texts)
                return [
                    _validate_score(score)
                    for _, score in zip(texts, scores, strict=True)
                ]
            except TextsRejectedError as rejection:
                if len(texts) == 1:
                    return [(None, repr(rejection))]
                return self.ask(texts[: len(texts) // 2]) + self.ask(
                    texts[len(texts) // 2 :]
                )
            except Exception as exc:
                last_error = repr(exc)
        return [(None, last_error)] * len(texts)

    def ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score batches of ``text_hash`` and ``text``, yielding ``RESPONSE_SCHEMA`` batches."""
        for batch in batches:
            for start in range(0, batch.num_rows, self.texts_per_call):
                chunk = batch.slice(start, self.texts_per_call).to_pydict()
                scores, errors = zip(*self.ask(chunk["text"]))
                yield pa.record_batch(
                    [chunk["text_hash"], scores, errors], schema=_RESPONSE_ARROW_SCHEMA
                )


@dataclass(frozen=True)
class RemoteScorer:
    """A scorer that sends each distinct text to an endpoint once and caches responses in a table.

    Later runs only send texts that have no score yet. Responses are committed in batches of
    ``texts_per_commit``, so an interruption loses at most one batch. ``tasks`` limits the number of
    concurrent requests and defaults to one per core.
    """

    client: ModelClient
    answers_path: str
    tasks: int | None = None
    texts_per_commit: int = 1_000_000

    def _ask_in_waves(self, pending: DataFrame, responses: Table) -> None:
        num_tasks = self.tasks or pending.sparkSession.sparkContext.defaultParallelism
        with scratch.scope():
            numbered, count = add_global_row_number(pending, ["text_hash"], "position")
            for offset in range(0, count, self.texts_per_commit):
                in_batch = F.col("position").between(
                    offset + 1, offset + self.texts_per_commit
                )
                batch = (
                    numbered.where(in_batch)
                    .drop("position")
                    .repartition(num_tasks, "text_hash")
                )
                responses.append(batch.mapInArrow(self.client.ask_all, RESPONSE_SCHEMA))

    def score(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Add ``sentiment_score`` (neutral for blank text, null on failure) and ``error``."""
        spark = rows.sparkSession
        responses = Table(spark, self.answers_path, RESPONSE_SCHEMA)
        text_hash = F.sha2(F.coalesce(text, F.lit("")), 256)
        keyed = rows.withColumns(
            {"text_hash": text_hash, "_blank": is_blank(F.col(text))}
        )
        pending = (
            keyed.where(~F.col("_blank"))
            .select("text_hash", F.col(text).alias("text"))
            .dropDuplicates(["text_hash"])
            .join(
                responses.read().where(F.col(SCORE_COLUMN).isNotNull()),
                "text_hash",
                "left_anti",
            )
        )
        self._ask_in_waves(pending, responses)
        scores = keep_first(
            responses.read(), ["text_hash"], [F.asc_nulls_last(SCORE_COLUMN), "error"]
        )
        return (
            lookup_join(keyed, scores, "text_hash", "left")
            .withColumn(
                SCORE_COLUMN,
                F.when(F.col("_blank"), NEUTRAL_SCORE).otherwise(F.col(SCORE_COLUMN)),
            )
            .select(*rows.columns, SCORE_COLUMN, "error")
        )

    def __call__(self, rows: DataFrame, text: str) -> DataFrame:
        """Implement ``Scorer``. A failed request leaves a null score, which fails the calling job."""
        return self.score(rows, text).drop("error")


def score_articles_remotely(articles: DataFrame, scorer: RemoteScorer) -> DataFrame:
    """Return one row per article with its ``outcome``: scored, blank, or failed with an ``error``."""
    flagged = articles.select(
        "article_id", "text", is_blank(F.col("text")).alias("is_blank")
    )
    outcome = (
        F.when(F.col("is_blank"), "blank")
        .when(F.col(SCORE_COLUMN).isNull(), "failed")
        .otherwise("scored")
    )
    scored = scorer.score(flagged).select(
        "article_id", outcome.alias("outcome"), SCORE_COLUMN, "error"
    )
    return scored.distinct()
