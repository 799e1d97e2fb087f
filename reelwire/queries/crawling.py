"""Queries for crawl planning, content extraction and crawl monitoring."""

from pyspark.sql import DataFrame, SparkSession

from reelwire.functions.markup import Selector
from reelwire.news import collection, extraction, listings, monitoring
from reelwire.news.layouts import FEED_LAYOUT, SEARCH_LAYOUT, FeedLayout, SearchLayout
from reelwire.operators.frames import repartition_if_small
from reelwire.sources.inputs import read_input, read_inputs

CRAWL_TABLES = ("tickers", "news_sources", "page_fetches")


def listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing URL for each ticker and source, in crawl order."""
    return listings.listing_urls(
        *read_inputs(spark, data_dir, "tickers", "news_sources")
    )


LISTING_URLS_SQL = """
SELECT ticker, source_id, kind,
    if(kind = 'feed', url_template, replace(url_template, '{}', replace(ticker, ' ', '+'))) AS url,
    row_number() OVER (ORDER BY ticker_pos, kind = 'feed', source_id) AS visit_pos
FROM (SELECT *, unnest((SELECT list(t) FROM tickers t), recursive := true) FROM news_sources)
WHERE kind IN ('search', 'feed')
"""


def extract_heading_links(
    spark: SparkSession, data_dir: str, layout: SearchLayout = SEARCH_LAYOUT
) -> DataFrame:
    """Extract result links from all fetched search pages, in document order."""
    return extraction.extract_links(read_input(spark, data_dir, "page_fetches"), layout)


def extract_feed_cards(
    spark: SparkSession, data_dir: str, layout: FeedLayout = FEED_LAYOUT
) -> DataFrame:
    """Extract cards from fetched feed pages, pairing each link with the next heading."""
    return extraction.extract_links(read_input(spark, data_dir, "page_fetches"), layout)


def extract_article_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and text from each fetched article page."""
    pages = extraction.filter_fetched_pages(read_input(spark, data_dir, "page_fetches"))
    return extraction.extract_articles(pages.select("fetch_id", "url", "html"))


def extract_custom_layout(
    spark: SparkSession, data_dir: str, body: Selector = Selector("article")
) -> DataFrame:
    """Extract titles and text from the ``pages`` table using a custom ``body`` selector."""
    pages = repartition_if_small(read_input(spark, data_dir, "pages"), "page_id")
    return extraction.extract_articles(pages, body)


def article_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article URLs to fetch from each run's listings, with their fetch status."""
    return collection.build_article_fetch_list(
        *read_inputs(spark, data_dir, *CRAWL_TABLES)
    )


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles linked from the first five results on each ticker's search pages."""
    tables = read_inputs(spark, data_dir, *CRAWL_TABLES)
    return collection.collect_articles(*tables, [SEARCH_LAYOUT]).select(
        collection.ARTICLE_COLUMNS
    )


def feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's first five valid articles whose heading mentions the ticker."""
    tables = read_inputs(spark, data_dir, *CRAWL_TABLES)
    return collection.collect_articles(*tables, [FEED_LAYOUT]).select(
        collection.ARTICLE_COLUMNS
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles found, submitted to the store and inserted per run, ticker and source."""
    tables = read_inputs(spark, data_dir, *CRAWL_TABLES, "sentiment_scores")
    return monitoring.ingest_counts(*tables)


def source_layout_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing and article pages that no longer match the layout, per run and source."""
    return monitoring.layout_health(*read_inputs(spark, data_dir, *CRAWL_TABLES))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests and URLs with no successful fetch, per run and host."""
    return monitoring.fetch_failure_report(read_input(spark, data_dir, "page_fetches"))


FETCH_FAILURE_REPORT_SQL = """
SELECT run_date, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, count(*) AS request_count,
    count(*) - count(status) AS transport_errors, count(*) FILTER (status >= 400) AS http_errors,
    count(DISTINCT url) AS url_count,
    url_count - count(DISTINCT url) FILTER (status < 400 AND html IS NOT NULL) AS lost_urls
FROM page_fetches GROUP BY 1, 2
"""
