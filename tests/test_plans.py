"""Tests for physical plan properties that the jobs rely on at scale, and for empty inputs."""

import inspect

import pytest

from reelwire.news import collection, extraction, trends
from reelwire.news.layouts import FEED_LAYOUT, SEARCH
from reelwire.queries import audience, jobs
from reelwire.queries.defaults import TARGET_TITLE
from reelwire.ratings import similarity
from reelwire.sources.inputs import read_input, read_inputs
from tests.support.executions import executions
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    session_settings,
)
from tests.test_against_sql import QUERY_MODULES

QUERIES = [
    function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
]
EMPTY_INPUT_ROW_COUNTS = {
    "age_group_bins": 5,
    "ratings_quality_report": 12,
    "weekday_run": 5,
    "global_max": 1,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_handle_empty_tables(spark, empty_dir, query):
    with session_settings(spark, {"spark.sql.crossJoin.enabled": "false"}):
        assert len(query(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            query.__name__, 0
        )


def test_large_fetch_log_is_parsed_without_shuffling_html(
    spark, sample_dir, as_if_huge
):
    fetches_df = read_input(spark, sample_dir, "page_fetches")
    parsed_df = collection.parse_pages(
        fetches_df, collection.link_parts() | collection.article_parts()
    )
    articles_df = extraction.extract_articles(
        extraction.filter_fetched_pages(fetches_df)
    )
    assert "Exchange" not in get_executed_plan(parsed_df) + get_executed_plan(
        articles_df
    )
    assert "LessThan(status,400)" in get_executed_plan(parsed_df)
    assert get_executed_plan(articles_df).count("ArrowEvalPython") == 1


def test_ticker_matching_avoids_joining_texts(spark, sample_dir):
    plan = get_executed_plan(
        trends.mention_sentiment(
            *read_inputs(spark, sample_dir, "tickers", "sentiment_scores")
        )
    )
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index("HashAggregate")


def test_filtered_links_evaluate_decoding_udf_once(spark, odd_dir):
    links_df = extraction.extract_links(
        read_input(spark, odd_dir, "page_fetches"), FEED_LAYOUT
    )
    assert (
        get_executed_plan(links_df.filter("href IS NOT NULL")).count("ArrowEvalPython")
        == 1
    )


def test_filtered_search_links_evaluate_python_udf_once(spark):
    listing_rows = [("hits", SEARCH, prefix) for prefix in ("site", "", None)]
    listings_df = create_df(
        spark, "url string, kind string, url_prefix string", *listing_rows
    )
    page = None, "hits", [{"href": href} for href in ("/?a&amp;b", "", None)]
    pages_df = create_df(
        spark,
        "run_date date, url string, search_links array<struct<href:string>>",
        page,
    )
    urls_df = collection.get_listing_links(listings_df, pages_df, SEARCH).select("url")
    assert_rows_equal(
        urls_df, [("site/?a&b",), ("site",), ("/?a&b",), ("",)] + 5 * [(None,)]
    )
    assert (
        get_executed_plan(urls_df.filter("url IS NOT NULL")).count("ArrowEvalPython")
        == 1
    )


def test_html_is_preprocessed_once_for_all_page_parts(spark, odd_dir):
    parts = collection.link_parts() | collection.article_parts()
    parsed_df = collection.parse_pages(
        read_input(spark, odd_dir, "page_fetches"), parts
    )
    assert get_executed_plan(parsed_df).count("regexp_replace(html") == 1


@pytest.mark.parametrize(("query", "shuffles"), [(jobs.news_sentiment_run, 3)])
def test_text_column_shuffle_count(spark, odd_dir, as_if_huge, query, shuffles):
    with executions(spark) as execution_log:
        query(spark, odd_dir)
    assert (
        execution_log.shuffles_of(r"\w*text|\w*article|_extract_paragraphs") == shuffles
    )


def test_ratings_scan_and_shuffle_counts_in_large_reports(spark, odd_dir, as_if_huge):
    with executions(spark) as execution_log:
        audience.top_genre_by_segment(spark, odd_dir).collect()
    assert execution_log.shuffles_of(r"user_id#\d+L, movie_id") == 1
    with executions(spark) as execution_log:
        tables = read_inputs(spark, odd_dir, "ratings", "movies")
        similarity.similar_movies(*tables, TARGET_TITLE).collect()
    assert execution_log.scans_of("rating") == 4
