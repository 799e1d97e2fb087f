"""Tests that every query with a reference SQL statement returns the same result as that SQL."""

import importlib
import pkgutil

import pytest

from reelwire import queries
from reelwire.queries import articles, audience, rating_tables, similarity, top_rated
from tests.support.frames import assert_rows_equal, run_sql

QUERY_MODULES = [
    importlib.import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
]
SQL_BY_QUERY = {
    getattr(module, name.removesuffix("_SQL").lower()): statement
    for module in QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL") and hasattr(module, name.removesuffix("_SQL").lower())
    if getattr(module, name.removesuffix("_SQL").lower()).__module__ == module.__name__
} | {similarity.approx_similar_pairs: similarity.OVERLAPPING_AUDIENCES_SQL}

SKEWED_JOIN_QUERIES = [
    audience.top_genre_by_segment,
    audience.best_rated_genre_by_segment,
    top_rated.top_rated_by_segment,
    rating_tables.ratings_enriched,
    rating_tables.user_title_matrix,
    rating_tables.latest_ratings_upsert,
    similarity.similar_movies,
    similarity.similar_to_top_rated,
    similarity.recommend_from_similar,
    similarity.similar_title_clusters,
    similarity.approx_similar_pairs,
    similarity.related_titles_random_walk,
    similarity.debiased_title_ratings,
    articles.article_dispositions,
    articles.story_groups,
    articles.article_revisions,
]


def name_of(query) -> str:
    return query.__name__


def check(spark, data_dir, query):
    columns, expected = run_sql(data_dir, SQL_BY_QUERY[query])
    result_df = query(spark, data_dir)
    assert expected, "the data must give the query something to return"
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query):
    check(spark, data_dir, query)


@pytest.mark.parametrize("query", SKEWED_JOIN_QUERIES, ids=name_of)
def test_salted_plan_matches_reference_sql(spark, odd_dir, as_if_huge, query):
    check(spark, odd_dir, query)
