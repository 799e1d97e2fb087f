"""Distributed crawler that writes the fetch log consumed by the news job."""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelwire import scratch
from reelwire.functions.urls import host
from reelwire.news.collection import MAX_ARTICLES, build_article_fetch_list
from reelwire.news.extraction import has_usable_page
from reelwire.news.layouts import LAYOUTS, Layout
from reelwire.news.listings import build_ticker_listings
from reelwire.operators.ranking import add_global_row_number
from reelwire.schemas import PAGE_FETCHES
from reelwire.sources.http import (
    MIN_ERROR_STATUS,
    TIMEOUT_SECONDS,
    USER_AGENT,
    Request,
    Transport,
    network_transport,
)
from reelwire.sources.tables import Table

URLS_PER_COMMIT = 5_000_000
PAGES_PER_BATCH = 200

_FETCHES_ARROW_SCHEMA = to_arrow_schema(PAGE_FETCHES)

# A fetcher maps (fetch_id, run_date, url) rows to fetch log rows.
Fetcher = Callable[[DataFrame], DataFrame]


def outcome() -> Column:
    """Classify a logged request as ok, http_error or transport_error."""
    status = F.col("status")
    http_outcome = F.when(status >= MIN_ERROR_STATUS, "http_error").otherwise("ok")
    return (
        F.when(status.isNull(), "transport_error")
        .otherwise(http_outcome)
        .alias("outcome")
    )


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches URLs in parallel through a transport, recording failures instead of raising them.

    Each request is logged with its ``status``, or with an ``error`` if no response was received.

    URLs are partitioned by host, salted into at most ``tasks_per_host`` tasks, to reduce skew while
    capping per-host concurrency. Extra columns are passed to the transport as request ``context``.
    """

    transport: Transport = network_transport
    user_agent: str = USER_AGENT
    timeout: float = TIMEOUT_SECONDS
    tasks_per_host: int = 32
    pause_seconds: float = 0.0

    def _request(
        self, fetch_id: int, run_date: date, url: str, **context: object
    ) -> dict:
        entry = {"fetch_id": fetch_id, "run_date": run_date, "url": url}
        entry["fetched_at"] = datetime.now(timezone.utc)
        request = Request(
            url, {"User-Agent": self.user_agent}, self.timeout, context=context
        )
        if self.pause_seconds:
            time.sleep(self.pause_seconds)
        try:
            response = self.transport(request)
        except Exception as exc:
            return entry | {"error": f"{type(exc).__name__}: {exc}"}
        html = response.body if response.status < MIN_ERROR_STATUS else None
        return entry | {"status": response.status, "html": html}

    def _request_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_PER_BATCH):
                requests = batch.slice(start, PAGES_PER_BATCH).to_pylist()
                entries = [self._request(**request) for request in requests]
                yield pa.RecordBatch.from_pylist(entries, _FETCHES_ARROW_SCHEMA)

    def __call__(self, requests: DataFrame) -> DataFrame:
        num_partitions = requests.sparkSession.sparkContext.defaultParallelism
        salt = F.pmod(F.xxhash64("url"), F.lit(self.tasks_per_host))
        partitioned = requests.repartition(num_partitions, host(F.col("url")), salt)
        return partitioned.mapInArrow(self._request_all, PAGE_FETCHES)


class FetchLog:
    """A table that records every request and its fetched page."""

    def __init__(
        self, spark: SparkSession, path: str, fetcher: Fetcher = HttpFetcher()
    ):
        self._spark = spark
        self._path = path
        self._fetcher = fetcher

    def _open(self) -> Table:
        return Table(self._spark, self._path, PAGE_FETCHES)

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read the log, optionally filtered to a single run."""
        df = self._open().read()
        return df if run_date is None else df.where(F.col("run_date") == run_date)

    def stream(self) -> DataFrame:
        """Read the log as a streaming DataFrame."""
        return self._open().stream()

    def fetch(
        self,
        urls: DataFrame,
        run_date: date,
        retry_failed: bool = False,
        urls_per_commit: int = URLS_PER_COMMIT,
    ) -> int:
        """Fetch each distinct ``url`` not yet requested in this run and return the request count.

        Pages are committed in batches, so an interruption loses at most one batch. With
        ``retry_failed``, URLs whose previous requests all failed are retried.
        """
        table = self._open()
        completed = (
            self.read(run_date).where(has_usable_page())
            if retry_failed
            else self.read(run_date)
        )
        pending = (
            urls.select("url").dropna().distinct().join(completed, "url", "left_anti")
        )
        last_fetch_id = table.progress.get("fetch_id", 0)
        with scratch.scope():
            numbered, count = add_global_row_number(
                pending, [F.xxhash64("url"), "url"], "position"
            )
            for start in range(0, count, urls_per_commit):
                end = min(count, start + urls_per_commit)
                batch = numbered.where(
                    F.col("position").between(start + 1, end)
                ).select(
                    (F.col("position") + last_fetch_id).alias("fetch_id"),
                    F.lit(run_date).alias("run_date"),
                    "url",
                )
                table.append(self._fetcher(batch), {"fetch_id": last_fetch_id + end})
        return count


def crawl(
    tickers: DataFrame,
    sources: DataFrame,
    log: FetchLog,
    run_date: date,
    layouts: Sequence[Layout] = LAYOUTS,
    max_articles: int = MAX_ARTICLES,
    retry_failed: bool = False,
) -> DataFrame:
    """Fetch all listing pages, then their candidate articles, and return the run's fetch log."""
    log.fetch(build_ticker_listings(tickers, sources), run_date, retry_failed)
    with scratch.scope():
        article_urls = build_article_fetch_list(
            tickers, sources, log.read(run_date), layouts, max_articles
        )
        log.fetch(article_urls.where(~F.col("has_page")), run_date, retry_failed)
    return log.read(run_date)
