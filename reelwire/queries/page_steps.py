"""Intermediate results of article collection, for debugging pages that yield no article."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions import markup
from reelwire.news import collection, extraction
from reelwire.news.collection import ARTICLE_COLUMNS, VISIT_KEY
from reelwire.news.layouts import FEED_LAYOUT, SEARCH, SEARCH_LAYOUT
from reelwire.news.listings import build_ticker_listings
from reelwire.operators.frames import union_all
from reelwire.queries.crawling import (
    CRAWL_TABLES,
    LISTING_URLS_SQL,
    extract_article_content,
)
from reelwire.sources.inputs import read_input, read_inputs

_LINK_COLUMNS = [*VISIT_KEY, "link_pos", "url"]


def _read_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.filter_fetched_pages(read_input(spark, data_dir, "page_fetches"))


def _load_parsed_inputs(
    spark: SparkSession, data_dir: str, articles: bool = False
) -> list[DataFrame]:
    """Load tickers, sources and each run's pages, parsing links and optionally articles."""
    tickers, sources, fetches = read_inputs(spark, data_dir, *CRAWL_TABLES)
    page_parts = collection.link_parts() | (
        collection.article_parts() if articles else {}
    )
    return [tickers, sources, collection.materialize_pages(fetches, page_parts)]


def search_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search URL for each ticker and search source."""
    listings = build_ticker_listings(
        *read_inputs(spark, data_dir, "tickers", "news_sources")
    )
    return listings.filter(F.col("kind") == SEARCH).select("ticker", "source_id", "url")


SEARCH_URL_SQL = (
    f"SELECT ticker, source_id, url FROM ({LISTING_URLS_SQL}) WHERE kind = 'search'"
)


def extract_card_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract feed cards and headings in document order, before pairing."""
    elements = FEED_LAYOUT.elements(F.col("html"))
    exploded = extraction.explode_links(
        _read_fetched_pages(spark, data_dir), elements, "fetch_id"
    )
    return exploded.withColumnRenamed("link_pos", "element_pos")


def concat_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search result's href and the full URL built from the source's prefix."""
    tickers, sources, pages = _load_parsed_inputs(spark, data_dir)
    links = collection.get_listing_links(
        build_ticker_listings(tickers, sources), pages, SEARCH_LAYOUT.kind
    )
    return links.select(*VISIT_KEY, "link_pos", "href", "url")


def cap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first N links per search page and feed; feed cards have no ticker yet."""
    tickers, sources, pages = _load_parsed_inputs(spark, data_dir)
    search_links = collection.search_links(tickers, sources, pages)
    return union_all([search_links, collection.get_feed_cards(sources, pages)]).select(
        _LINK_COLUMNS
    )


def filter_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed cards whose heading mentions a ticker, one row per matching ticker."""
    return collection.get_feed_links(*_load_parsed_inputs(spark, data_dir)).select(
        *_LINK_COLUMNS, "heading"
    )


def _get_usable_links(spark: SparkSession, data_dir: str) -> DataFrame:
    tickers, sources, pages = _load_parsed_inputs(spark, data_dir, articles=True)
    return collection.join_article_pages(
        collection.select_candidate_links(tickers, sources, pages), pages
    )


def join_links_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate links whose fetched page contains an article."""
    return _get_usable_links(spark, data_dir).select(_LINK_COLUMNS)


def cap_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid links up to the article limit per ticker and source."""
    return collection.limit_links_per_visit(_get_usable_links(spark, data_dir)).select(
        _LINK_COLUMNS
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union search and feed articles; ``kind_pos`` sorts search sources first."""
    articles = collection.collect_articles(*read_inputs(spark, data_dir, *CRAWL_TABLES))
    return articles.select(*ARTICLE_COLUMNS, "kind_pos")


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article page's untrimmed title, or null if it is missing."""
    pages = extraction.parse_article_pages(_read_fetched_pages(spark, data_dir))
    return pages.select(
        "fetch_id", markup.plain_text(F.col("article.title")).alias("title")
    )


def default_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article page's title as stored: trimmed, or the default if it is missing."""
    return extract_article_content(spark, data_dir).select("fetch_id", "title")


def extract_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article page's paragraphs with their 1-based positions."""
    pages = extraction.parse_article_pages(_read_fetched_pages(spark, data_dir))
    exploded = pages.select(
        "fetch_id", F.posexplode("article.paragraphs").alias("pos", "encoded")
    )
    paragraphs = exploded.select(
        "fetch_id", F.col("pos") + 1, markup.plain_text(F.col("encoded"))
    )
    return paragraphs.toDF("fetch_id", "paragraph_pos", "paragraph")


def join_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each article page's paragraphs into a single string."""
    return extract_article_content(spark, data_dir).select("fetch_id", "text")
