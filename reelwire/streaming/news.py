"""Streaming jobs for news ingestion and monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.news import collection
from reelwire.news.cleaning import SCRAPE_ORDER, normalize
from reelwire.news.collection import PAGE_KEY, VISIT_KEY
from reelwire.news.layouts import SEARCH_LAYOUT, Layout
from reelwire.news.listings import build_ticker_listings
from reelwire.news.scoring import Scorer, lexicon_scorer
from reelwire.news.store import GENERATION, ScoreStore
from reelwire.news.trends import daily_sentiment
from reelwire.operators.skew import lookup_join
from reelwire.scratch import materialize
from reelwire.sources.buckets import BucketedTable
from reelwire.streaming.job import MicroBatch, StreamJob

_RUN_TICKER_KEYS = ["run_date", "ticker"]


def ingest_stream(
    articles: DataFrame,
    store: ScoreStore,
    checkpoint: str,
    scorer: Scorer = lexicon_scorer,
    processed_at: datetime | None = None,
) -> StreamJob:
    """Clean and score articles as complete runs arrive, and store those with a new title.

    Titles are deduplicated against the store, so batch retries and full replays are idempotent.
    """

    def process_batch(batch: MicroBatch) -> None:
        store.clean_and_append(batch.rows, SCRAPE_ORDER, scorer, processed_at)

    return StreamJob(articles, process_batch, checkpoint, store.create().path)


def article_stream(
    tickers: DataFrame,
    sources: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    layouts: tuple[Layout, ...] = (SEARCH_LAYOUT,),
    max_articles: int = collection.MAX_ARTICLES,
) -> StreamJob:
    """Incrementally update the table of collected articles while the crawler is still writing.

    A late page can insert, update or delete an article, which a stream-stream join cannot handle.
    Parsed pages and their links are therefore stored in tables bucketed by URL. Each batch rebuilds
    only the visits whose listing or article pages it contains, and reads only the required buckets.
    """
    spark = tickers.sparkSession
    result_path = f"{output_dir}/articles"
    parts = collection.link_parts(layouts) | collection.article_parts(layouts)
    listings = build_ticker_listings(tickers, sources).select(
        "ticker", "source_id", "url"
    )

    def extract_links(pages: DataFrame) -> DataFrame:
        return collection.select_candidate_links(
            tickers, sources, pages, layouts, max_articles
        )

    def process_batch(batch: MicroBatch) -> None:
        new_pages = materialize(collection.parse_pages(batch.rows, parts), spark)
        pages = batch.add_to(f"{output_dir}/parsed_pages", new_pages, PAGE_KEY)
        links = batch.add_to(
            f"{output_dir}/links",
            extract_links(new_pages).select(*VISIT_KEY, "url"),
            PAGE_KEY,
        )

        listing_visits = lookup_join(
            listings, new_pages.select(PAGE_KEY).distinct(), "url"
        ).select(VISIT_KEY)
        visits = materialize(
            listing_visits.union(links.matching(new_pages).select(VISIT_KEY)).distinct()
        )
        listing_pages = pages.matching(visits.join(listings, ["ticker", "source_id"]))
        candidate_links = materialize(
            extract_links(collection.deduplicate_fetches(listing_pages)).join(
                visits, VISIT_KEY
            )
        )
        article_pages = collection.deduplicate_fetches(pages.matching(candidate_links))
        updates = collection.linked_articles(
            candidate_links, article_pages, layouts, max_articles
        )
        updates = updates.select(collection.ARTICLE_COLUMNS)

        articles = BucketedTable(batch.table(result_path, updates.schema), VISIT_KEY)
        updates = articles.gathered(updates)
        articles.update(
            visits,
            lambda existing: existing.join(visits, VISIT_KEY, "left_anti").union(
                updates
            ),
        )

    return StreamJob(fetches, process_batch, f"{result_path}_checkpoint", result_path)


def article_count_stream(articles: DataFrame, output_dir: str) -> StreamJob:
    """Maintain running counts of delivered articles, distinct articles and distinct content.

    For each run and ticker, the state store holds one row per article ID, one per content hash and
    one for the total row count. Using an aggregation combines duplicates before the shuffle. A key
    is new if it was first and last seen in the same batch.
    """
    result_path = f"{output_dir}/article_counts"
    keys_by_kind = F.create_map(
        F.lit("row"),
        F.lit(""),
        F.lit("article"),
        F.col("article_id").cast("string"),
        F.lit("content"),
        F.col("content_hash"),
    )
    seen_in_one_batch = F.min("batch_time") == F.max("batch_time")
    key_counts = (
        normalize(articles.filter(F.col("ticker").isNotNull()))
        .select(*_RUN_TICKER_KEYS, F.explode(keys_by_kind).alias("kind", "key"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_RUN_TICKER_KEYS, "kind", "key")
        .agg(F.count("*").alias("rows"), seen_in_one_batch.alias("is_new"))
    )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(_RUN_TICKER_KEYS).agg(
            F.max("delivered_count").alias("delivered_count"),
            F.sum("article_count").alias("article_count"),
            F.sum("content_count").alias("content_count"),
        )

    def process_batch(batch: MicroBatch) -> None:
        kind, is_new = F.col("kind"), F.col("is_new")
        changes = batch.rows.select(
            *_RUN_TICKER_KEYS,
            F.when(kind == "row", F.col("rows")).alias("delivered_count"),
            (is_new & (kind == "article")).cast("bigint").alias("article_count"),
            (is_new & (kind == "content")).cast("bigint").alias("content_count"),
        )
        batch.merge_into(result_path, changes, merge_counts)

    return StreamJob(
        key_counts, process_batch, f"{result_path}_checkpoint", result_path, "update"
    )


def sentiment_stream(scores: DataFrame, output_dir: str) -> StreamJob:
    """Maintain daily sentiment per ticker. The state store holds one row per ticker and day.

    Only a score store's latest generation is published, so rescoring replaces all aggregates.
    """
    result_path = f"{output_dir}/daily_sentiment"
    if GENERATION not in scores.columns:
        scores = scores.withColumn(GENERATION, F.lit(0))

    def process_batch(batch: MicroBatch) -> None:
        (latest_generation,) = batch.rows.agg(F.max(GENERATION)).head()
        batch.publish(
            result_path,
            batch.rows.filter(F.col(GENERATION) == latest_generation).drop(GENERATION),
        )

    daily_stats = daily_sentiment(scores, GENERATION)
    return StreamJob(
        daily_stats, process_batch, f"{result_path}_checkpoint", result_path, "complete"
    )
