"""Intermediate results of the cleaning and storage steps, for tracing individual articles."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions import text
from reelwire.functions.dates import instant_or_now
from reelwire.news import cleaning, scoring, store
from reelwire.news.cleaning import SCRAPE_ORDER
from reelwire.queries import shared_sql as sql
from reelwire.queries.articles import (
    RECORDS_TO_ROWS_SQL,
    clean_articles,
    records_to_rows,
)
from reelwire.queries.defaults import RUN_TIME
from reelwire.queries.store import UNSEEN_ARTICLES_SQL
from reelwire.sources.inputs import read_input


def _select_article_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    articles = read_input(spark, data_dir, "articles")
    return articles.withColumns(columns).select("article_id", *columns)


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped record's URL and the ticker it was collected for."""
    return records_to_rows(spark, data_dir).select(
        "batch_id", "record_pos", "url", "ticker"
    )


TAG_ROWS_SQL = f"SELECT batch_id, record_pos, url, ticker FROM ({RECORDS_TO_ROWS_SQL})"


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each article's text into a single space."""
    return _select_article_columns(
        spark, data_dir, text=text.collapse_whitespace(F.col("text"))
    )


COLLAPSE_WHITESPACE_SQL = (
    f"SELECT article_id, {sql.COLLAPSED_TEXT} AS text FROM articles"
)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from each title."""
    return _select_article_columns(
        spark, data_dir, title=text.strip_whitespace(F.col("title"))
    )


STRIP_WHITESPACE_SQL = f"SELECT article_id, {sql.STRIPPED_TITLE} AS title FROM articles"


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each ticker and title for case-insensitive matching."""
    return _select_article_columns(
        spark, data_dir, ticker=F.lower("ticker"), title=F.lower("title")
    )


LOWERCASE_SQL = (
    "SELECT article_id, lower(ticker) AS ticker, lower(title) AS title FROM articles"
)


def neutral_if_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the articles with blank text, which are neutral regardless of the scorer."""
    blank_articles = read_input(spark, data_dir, "articles").filter(
        text.is_blank(F.col("text"))
    )
    return scoring.score_articles(blank_articles).select(
        "article_id", scoring.SCORE_COLUMN
    )


NEUTRAL_IF_BLANK_SQL = f"""
SELECT DISTINCT article_id, 0.5::DOUBLE AS sentiment_score
FROM articles WHERE text IS NULL OR regexp_full_match(text, '{sql.WHITESPACE}*')
"""


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's content hash, used for deduplication."""
    normalized = cleaning.normalize(read_input(spark, data_dir, "articles"))
    return normalized.select("article_id", "content_hash").distinct()


CONTENT_HASH_SQL = (
    f"WITH {sql.NORMALIZED_CTE} SELECT article_id, content_hash FROM normalized"
)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article kept by deduplication for each run, ticker and content hash."""
    normalized = cleaning.normalize(read_input(spark, data_dir, "articles"))
    return cleaning.deduplicate_articles(normalized).select(
        *cleaning.DEDUP_KEY, "article_id"
    )


DEDUP_KEEP_FIRST_SQL = f"""
WITH {sql.CLEANED_CTE} SELECT run_date, ticker, content_hash, article_id FROM cleaned
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned articles that lack a ticker or title, both of which the store requires."""
    return store.filter_storable(clean_articles(spark, data_dir)).select(
        "article_id", "ticker", "title"
    )


DROP_INCOMPLETE_SQL = f"""
WITH {sql.CLEANED_CTE}
SELECT article_id, ticker, title FROM cleaned WHERE ticker IS NOT NULL AND title IS NOT NULL
"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns of the cleaned articles that are written to the store."""
    return clean_articles(spark, data_dir).select(
        "ticker", "title", *store.STORED_COLUMN_NAMES
    )


PROJECT_COLUMNS_SQL = (
    f"WITH {sql.CLEANED_CTE} SELECT ticker, title, text, url FROM cleaned"
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the projected columns to match the store's schema."""
    return project_columns(spark, data_dir).withColumnsRenamed(
        store.STORED_COLUMN_NAMES
    )


RENAME_COLUMNS_SQL = f"""
SELECT ticker, title, text AS article_text, url AS source_url FROM ({PROJECT_COLUMNS_SQL})
"""


def _get_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_input(spark, data_dir, "sentiment_scores")
    return store.build_new_entries(
        clean_articles(spark, data_dir), SCRAPE_ORDER, stored
    )


def anti_join_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new articles that would be appended to the store (a dry run)."""
    return _get_new_entries(spark, data_dir).select(
        "ticker", "title", *store.STORED_COLUMN_NAMES.values()
    )


ANTI_JOIN_STORED_SQL = UNSEEN_ARTICLES_SQL


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that would be assigned to the new articles."""
    return _get_new_entries(spark, data_dir).select("id", "article_id", "title")


ASSIGN_IDS_SQL = f"""
WITH {sql.CLEANED_CTE},
offers AS (
    SELECT * FROM cleaned WHERE ticker IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY run_date, article_id) = 1)
SELECT row_number() OVER (ORDER BY run_date, article_id)
    + (SELECT greatest(max(id), 0) FROM sentiment_scores) AS id, article_id, title
FROM offers ANTI JOIN sentiment_scores USING (title)
"""


def stamp_processed(
    spark: SparkSession, data_dir: str, processed_at: datetime | None = RUN_TIME
) -> DataFrame:
    """Add an insertion timestamp to new articles: ``processed_at``, or else the current second."""
    timestamp = instant_or_now(processed_at).alias("processed_date")
    return _get_new_entries(spark, data_dir).select("title", timestamp)


STAMP_PROCESSED_SQL = f"""
SELECT title, TIMESTAMPTZ '{RUN_TIME}' AS processed_date FROM ({UNSEEN_ARTICLES_SQL})
"""
