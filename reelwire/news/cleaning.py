"""Normalisation and deduplication of scraped articles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.functions.text import (
    CONTENT_KEY_CHARS,
    collapse_whitespace,
    content_hash,
    strip_whitespace,
)
from reelwire.operators.ranking import keep_first

SCRAPE_ORDER = ["run_date", "article_id"]

# Articles are only deduplicated within the same run and ticker.
DEDUP_KEY = ["run_date", "ticker", "content_hash"]


def normalize(
    articles: DataFrame, key_chars: int | None = CONTENT_KEY_CHARS
) -> DataFrame:
    """Trim the title and text, collapse whitespace in the text, and add ``content_hash``."""
    title, text = F.col("title"), F.col("text")
    cleaned_cols = {
        "title": strip_whitespace(title),
        "text": F.trim(collapse_whitespace(text)),
    }
    hash_col = content_hash(title, text, key_chars)
    return articles.withColumns(cleaned_cols).withColumn("content_hash", hash_col)


def deduplicate_articles(
    normalized: DataFrame, order_by: Sequence[str] = SCRAPE_ORDER
) -> DataFrame:
    """Keep the first article per run, ticker and content hash."""
    return keep_first(normalized, DEDUP_KEY, order_by)


def clean_articles(
    articles: DataFrame,
    order_by: Sequence[str] = SCRAPE_ORDER,
    key_chars: int | None = CONTENT_KEY_CHARS,
) -> DataFrame:
    """Normalise and deduplicate articles, returning the same columns as the input.

    Text is cleaned but not truncated. Duplicates share a title and the first ``key_chars``
    characters of text, so edits past that prefix are ignored. Pass None to compare the full text.
    """
    return deduplicate_articles(normalize(articles, key_chars), order_by).select(
        articles.columns
    )
