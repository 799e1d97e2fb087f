"""Tests for rating reports on small hand-computed cases, and for the error bounds of estimates."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reelwire import schemas
from reelwire.queries import audience as audience_queries
from reelwire.queries import similarity as similarity_queries
from reelwire.ratings import audience, genres, similarity, sketches, walk
from reelwire.ratings.latest import upsert_ratings
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    collect_rows,
    fetch_sql_rows,
)


@pytest.fixture
def users(spark):
    ages = {"student": [19, 20, 25], "writer": [26, 45, 46], None: [35]}
    profiles = [(age, occupation) for occupation in ages for age in ages[occupation]]
    rows = [(user_id, *profile) for user_id, profile in enumerate(profiles, 1)]
    return create_df(spark, "user_id long, age int, occupation string", *rows)


@pytest.fixture
def movies(spark):
    genre_columns_ddl = ", ".join(
        f"`genre_{name}` int"
        for name in ("Comedy", "Action", "Drama", "Sci-Fi", "unknown")
    )
    return create_df(
        spark,
        f"movie_id long, title string, {genre_columns_ddl}",
        (10, "A", 1, 1),
        (11, "B", 1),
        (12, "B", 0, 0, 1),
        (13, "C", 0, 0, 0, 1),
        (14, "D", 0, 0, 0, 0, 1),
        (15, "E", 0, 0, 1),
    )


@pytest.fixture
def ratings(spark):
    by_movie = {
        10: {1: 1, 2: 2, 3: 3, 4: 4},
        11: {1: 2, 2: 2, 3: 4},
        12: {2: 4},
        13: {1: 5, 2: 4, 4: 2, 5: 1},
        14: {1: 3, 2: 3, 6: 3},
        15: {3: 5},
        99: {7: 5},
    }
    rows = [
        (user, movie, rating)
        for movie in by_movie
        for user, rating in by_movie[movie].items()
    ]
    return create_df(spark, schemas.RATINGS, *rows)


def test_mean_age_is_rounded_and_excludes_null_occupation(users):
    assert_rows_equal(
        audience.mean_age_by_occupation(users), [("student", 21.33), ("writer", 39.0)]
    )


def test_age_group_bins_include_empty_bins(users):
    bins_df = audience.age_group_bins(users.filter("age < 21"))
    assert bins_df.count() == 5
    assert_rows_equal(
        bins_df.filter("age_group = '46+'"), [("46+", 45, 46, 0, None, None)]
    )


def test_top_genre_at_bin_edges_with_ties_and_empty_segments(users, ratings, movies):
    expected = [
        ("student", "20-25", "Comedy", 4),
        ("writer", "26-35", "Action", 1),
        ("writer", "36-45", "Sci-Fi", 1),
    ]
    assert_rows_equal(genres.top_genre_by_segment(users, ratings, movies), expected)
    all_segments_df = genres.top_genre_by_segment(
        users, ratings, movies, include_empty=True
    )
    assert_rows_equal(all_segments_df.filter("rating_count > 0"), expected)
    assert_rows_equal(
        all_segments_df.filter("rating_count = 0").select("genre"), [("Action",)] * 5
    )


def test_age_groups_are_configurable(users, ratings, movies):
    report_df = genres.top_genre_by_segment(users, ratings, movies, {"any": 0})
    assert_rows_equal(
        report_df, [("student", "any", "Comedy", 6), ("writer", "any", "Sci-Fi", 2)]
    )


def test_similar_titles_keep_negative_scores_and_drop_undefined_ones(ratings, movies):
    expected = [(1, "B", 1.0, 3, 4), (2, "C", -1.0, 3, 4)]
    assert collect_rows(similarity.similar_movies(ratings, movies, "A", 1)) == expected
    assert (
        collect_rows(similarity.similar_movies(ratings, movies, "A", 1, min_score=0.95))
        == expected[:1]
    )


def test_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        [(1, 1, 5, None), (1, 2, 2, 50), (2, 1, 1, None)],
        [(1, 1, 1, 10), (1, 2, 3, 50), (2, 1, None, 99)],
        [(1, 2, 5, 40), (3, 1, 0, 5), (3, 1, 0, 5)],
    ]
    for n, order in enumerate(permutations(batches)):
        for batch in (*order, order[0]):
            result_df = upsert_ratings(
                create_df(spark, schemas.RATINGS, *batch), tmp_path / str(n)
            )
        assert_rows_equal(
            result_df, [(1, 1, 1, 10), (1, 2, 3, 50), (2, 1, 1, None), (3, 1, 0, 5)]
        )


def assert_errors_within_tolerance(
    errors: list[tuple[int, int]], p95_rtol: float, max_rtol: float
) -> None:
    """Assert that at least 95% of errors are within `p95_rtol` and all are within `max_rtol`.

    Each entry pairs an absolute error with the true size that the tolerances are relative to.
    Absolute errors of up to 2 and 3, respectively, are always accepted.
    """
    assert (
        sum(error <= max(2, p95_rtol * size) for error, size in errors)
        >= 0.95 * len(errors)
        > 0
    )
    assert all(error <= max(3, max_rtol * size) for error, size in errors)


def test_approx_segment_reach_is_within_tolerance(spark, data_dir):
    exact = {
        row[:4]: row[4]
        for row in fetch_sql_rows(data_dir, audience_queries.EXACT_SEGMENT_REACH_SQL)
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(audience_queries.approx_segment_reach(spark, data_dir))
    }
    assert estimates.keys() == exact.keys() and min(estimates.values()) >= 1
    assert_errors_within_tolerance(
        [(abs(estimates[key] - size), size) for key, size in exact.items()], 0.05, 0.15
    )


def test_approx_shared_audiences_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(data_dir, similarity_queries.EXACT_SHARED_AUDIENCES_SQL)
    actual = collect_rows(similarity_queries.approx_co_occurrence(spark, data_dir))
    estimates = {(a, b): estimate for a, b, estimate in actual}
    assert len(actual) == len(exact)
    assert_errors_within_tolerance(
        [
            (abs(estimates[a, b] - intersection), union)
            for a, b, intersection, union in exact
        ],
        0.02,
        0.06,
    )


def test_sketches_stay_accurate_at_high_cardinality(spark, movies):
    users_df = spark.range(600_000).selectExpr(
        "id AS user_id", "30 AS age", "'clerk' AS occupation"
    )
    movie_ids = F.array_compact(
        F.array(F.lit(10), F.when(F.col("user_id") % 2 == 0, 13))
    )
    ratings_df = users_df.select(
        "user_id", F.explode(movie_ids).alias("movie_id"), F.lit(3).alias("rating")
    )
    reach = {
        row.genre: row.user_estimate
        for row in genres.estimate_segment_reach(users_df, ratings_df, movies).collect()
    }
    assert reach == pytest.approx(
        {"Action": 600_000, "Comedy": 600_000, "Sci-Fi": 300_000}, rel=0.05
    )
    shared_estimate = (
        sketches.estimate_shared_audiences(ratings_df, movies).head().shared_estimate
    )
    assert shared_estimate == pytest.approx(300_000, abs=0.02 * 600_000)
