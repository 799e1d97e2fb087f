"""Listing URL generation and ticker mention matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.functions.urls import build_search_url
from reelwire.news.layouts import FEED, SEARCH
from reelwire.operators.lists import cross_join_entries
from reelwire.operators.ranking import add_global_row_number

VISITING_ORDER = ["ticker_pos", "kind_pos", "source_id"]


def filter_supported_sources(sources: DataFrame) -> DataFrame:
    """Keep supported source kinds and add ``kind_pos``, which sorts search sites before feeds."""
    supported = sources.filter(F.col("kind").isin(SEARCH, FEED))
    return supported.withColumn("kind_pos", (F.col("kind") == FEED).cast("int"))


def build_ticker_listings(tickers: DataFrame, sources: DataFrame) -> DataFrame:
    """Cross join supported sources with tickers and add the listing ``url`` for each pair."""
    visits = cross_join_entries(
        filter_supported_sources(sources), tickers.select("ticker", "ticker_pos")
    )
    template = F.col("url_template")
    url = F.when(
        F.col("kind") == SEARCH, build_search_url(template, F.col("ticker"))
    ).otherwise(template)
    return visits.withColumn("url", url)


def listing_urls(tickers: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the listing URL for each ticker and source, numbered in visiting order."""
    listings = build_ticker_listings(tickers, sources).select(
        "ticker", "kind", "url", *VISITING_ORDER
    )
    numbered, _ = add_global_row_number(listings, VISITING_ORDER, "visit_pos")
    return numbered.select("ticker", "source_id", "kind", "url", "visit_pos")


def match_ticker_mentions(
    df: DataFrame, tickers: DataFrame, *text_cols: str
) -> DataFrame:
    """Join each row to the tickers found in any of ``text_cols`` (case-insensitive substring)."""
    lowercased = df.withColumn("_folded", F.array(*map(F.lower, text_cols)))
    search_terms = tickers.select(
        "ticker", "ticker_pos", F.lower("ticker").alias("_needle")
    )

    def is_mentioned(entry: Column) -> Column:
        return F.exists("_folded", lambda text: text.contains(entry["_needle"]))

    return cross_join_entries(lowercased, search_terms, is_mentioned).drop(
        "_folded", "_needle"
    )
