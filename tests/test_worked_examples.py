"""Query tests on small datasets with hand-computed results, covering both sides of each threshold."""

import hashlib
from datetime import date, datetime, timezone

import pytest

from reelwire.queries import (
    articles,
    audience,
    crawling,
    rating_tables,
    similarity,
    top_rated,
)
from reelwire.queries.defaults import TARGET_TITLE
from reelwire.schemas import GENRE_FLAGS
from tests.support import odd_tables
from tests.support.frames import assert_rows_equal

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, odd_tables.write(tmp_path, tables))


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_movie_row(movie_id: int, title: str | None, **flags: int | None) -> tuple:
    return (
        movie_id,
        title,
        None,
        None,
        None,
        *[flags.get(genre, 0) for genre in GENRE_FLAGS],
    )


def article(article_id, title, text="x", url=None, ticker="T", day=MONDAY) -> tuple:
    return article_id, day, utc_datetime(2024, 1, 1), ticker, 1, title, text, url


def test_top_rated_by_genre(run):
    movies = [
        make_movie_row(1, "A", war=1, drama=1),
        make_movie_row(2, "A", war=1),
        make_movie_row(3, "B", war=1, crime=2),
    ]
    ratings = [(9, 1, 4)] * 34 + [(9, 1, None), (9, 2, 4)] + [(9, 3, 6)] * 35
    expected = [("war", 1, "B", 6.0, 35), ("war", 2, "A", 4.0, 35)]
    assert_rows_equal(
        run(top_rated.top_rated_by_genre, movies=movies, ratings=ratings), expected
    )


def test_top_rated_by_segment(run):
    users = [(age, age, "F", "cook") for age in (19, 20, 25, 26)]
    ratings = [(20, 1, 3)] * 34 + [(25, 1, 3)] + [(25, 2, 3)] * 35
    ratings += [(19, 1, 5)] * 35 + [(26, 1, 5)] * 34
    tables = {
        "users": users,
        "movies": [make_movie_row(1, "a"), make_movie_row(2, "B")],
        "ratings": ratings,
    }
    expected = [("cook", "20-25", 1, "B", 3.0, 35), ("cook", "20-25", 2, "a", 3.0, 35)]
    assert_rows_equal(run(top_rated.top_rated_by_segment, **tables), expected)


def test_top_rated_backfill(run):
    december_start_ts = int(utc_datetime(2023, 12, 1).timestamp())
    ratings = [(9, 1, 2, 0)] * 34 + [(9, 1, 2, december_start_ts - 1), (9, 1, 5, None)]
    ratings += [(9, 2, 3, 0)] * 34 + [
        (9, 2, 3, december_start_ts),
        (9, 2, 1, december_start_ts + 31 * 86_400),
    ]
    movies = [make_movie_row(1, "A"), make_movie_row(2, "B")]
    assert_rows_equal(
        run(top_rated.top_rated_backfill, movies=movies, ratings=ratings),
        [
            (date(2023, 11, 30), 1, "A", 2.0, 35),
            (date(2023, 12, 31), 1, "B", 3.0, 35),
            (date(2023, 12, 31), 2, "A", 2.0, 35),
        ],
    )


def test_best_rated_genre_by_segment(run):
    users = [(1, 45, "F", "cook"), (2, 46, "F", "cook"), (3, 46, "F", None)]
    movies = [
        make_movie_row(1, None, war=1, drama=1),
        make_movie_row(2, "B", crime=1, unknown=1),
    ]
    ratings = [(1, 1, 4)] * 35 + [(1, 2, 5)] * 34 + [(2, 1, 0)] * 5 + [(3, 1, 1)] * 35
    actual = run(
        audience.best_rated_genre_by_segment,
        users=users,
        movies=movies,
        ratings=ratings,
    )
    assert_rows_equal(actual, [("cook", "36-45", "drama", 4.0, 35, 3.5)])


def test_ratings_enriched(run):
    users = [(1, 19, None, None), (2, 35, "M", "cook")]
    movies = [
        make_movie_row(1, "A", war=1, sci_fi=1, drama=None),
        make_movie_row(2, None, unknown=1),
    ]
    ratings = [
        (1, 2, None, None),
        (2, 1, 6, 7),
        (2, 1, 6, 7),
        (3, 1, 1, 1),
        (1, 3, 1, 1),
    ]
    expected = [(1, 2, None, None, 19, None, None, None, None, "")]
    expected += [(2, 1, 6, 7, 35, "26-35", "M", "cook", "A", "sci_fi|war")] * 2
    actual = run(
        rating_tables.ratings_enriched, users=users, movies=movies, ratings=ratings
    )
    assert_rows_equal(actual, expected)


def test_title_rating_stats(run):
    movies = [
        make_movie_row(1, "A"),
        make_movie_row(2, "A"),
        make_movie_row(3, "A "),
        make_movie_row(4, None),
        make_movie_row(5, "B"),
    ]
    ratings = [
        (1, 1, 5),
        (1, 2, 0),
        (2, 1, 1),
        (2, 3, -1),
        (1, 4, 5),
        (1, 5, None),
        (1, 6, 5),
    ]
    actual = run(rating_tables.title_rating_stats, movies=movies, ratings=ratings)
    assert_rows_equal(actual, [("A", 2.0, 3, 2), ("A ", -1.0, 1, 1)])


def test_ratings_quality_report(run):
    users = [(1, 19, "F", "cook"), (2, 20, "F", None), (3, None, "F", "")]
    movies = [
        make_movie_row(1, "A"),
        make_movie_row(2, "A", unknown=2),
        make_movie_row(3, None, war=None),
        make_movie_row(4, None),
    ]
    ratings = [(1, 1, None, None)] * 2 + [
        (1, 1, 0, 5),
        (9, 1, 1, 5),
        (9, 9, 5, 5),
        (8, 2, 6, 5),
    ]
    failure_counts = {
        ("ratings", 6): dict(
            null_rating=2, rating_out_of_range=2, null_timestamp=2, unknown_user=3
        )
        | dict(unknown_movie=1, repeated_row=1, repeated_pair=2),
        ("movies", 4): dict(null_title=2, shared_title=2, bad_genre_flag=2),
        ("users", 3): dict(no_age_group=2, null_occupation=1),
    }
    expected = [
        (check, table, failure_count, total_rows)
        for (table, total_rows), checks in failure_counts.items()
        for check, failure_count in checks.items()
    ]
    actual = run(
        rating_tables.ratings_quality_report,
        users=users,
        movies=movies,
        ratings=ratings,
    )
    assert_rows_equal(actual, expected)


# Across 50 users, ratings for A and B correlate positively with each other and negatively with C.
# D also correlates positively with A but has only 49 raters.
CORRELATED_MOVIES = [
    make_movie_row(movie_id, title) for movie_id, title in enumerate("ABCDE")
]
CORRELATED_RATINGS = [
    (user_id, movie_id, rating_values[user_id % 2])
    for movie_id, rating_values in enumerate([(1, 3), (2, 3), (2, 1), (1, 2), (1, 1)])
    for user_id in range(49 if movie_id == 3 else 50)
]


def test_similar_to_top_rated(run):
    assert_rows_equal(
        run(
            similarity.similar_to_top_rated,
            movies=CORRELATED_MOVIES,
            ratings=CORRELATED_RATINGS,
        ),
        [
            (1, "B", 1, "A", 1.0, 50, 50),
            (1, "B", 2, "C", -1.0, 50, 50),
            (2, "A", 1, "B", 1.0, 50, 50),
            (2, "A", 2, "C", -1.0, 50, 50),
            (3, "C", 1, "A", -1.0, 50, 50),
            (3, "C", 2, "B", -1.0, 50, 50),
        ],
    )


def test_recommend_from_similar(run):
    at_like_threshold = [(100, 0, 3), (100, 0, 5)]
    below_like_threshold = [(101, 0, 3), (101, 0, 4)]
    ratings = (
        CORRELATED_RATINGS
        + at_like_threshold
        + below_like_threshold
        + [(102, 2, 5), (103, 3, 5)]
    )
    actual = run(
        similarity.recommend_from_similar, movies=CORRELATED_MOVIES, ratings=ratings
    )
    assert_rows_equal(actual, [(100, 1, "B", 1.0, 1)])


def test_related_titles_random_walk(run):
    """The only user who likes the target also likes B, so propagated weight is split equally."""
    movies = [
        make_movie_row(1, TARGET_TITLE),
        make_movie_row(2, "B"),
        make_movie_row(3, "C"),
    ]
    ratings = [(1, 1, 4), (1, 2, 5), (1, 3, 3), (2, 3, 5)]
    actual = run(similarity.related_titles_random_walk, movies=movies, ratings=ratings)
    assert_rows_equal(actual, [(TARGET_TITLE, 0.575, 1), ("B", 0.425, 1)])


def test_debiased_title_ratings(run):
    """The global mean is 3. A's bias starts at 1, and each iteration sets it to 1/2 + bias/4."""
    movies = [make_movie_row(1, "A"), make_movie_row(2, "B")]
    ratings = [(1, 1, 5), (2, 2, 1)] * 10
    title_bias = 2 / 3 + 0.25**9 / 3
    actual = run(similarity.debiased_title_ratings, movies=movies, ratings=ratings)
    assert_rows_equal(
        actual, [("A", 10, 5.0, 3 + title_bias), ("B", 10, 1.0, 3 - title_bias)]
    )


def test_article_dispositions(run):
    prefix = "x" * 199
    cases = [
        (article(1, "A", prefix + "a"), "A" + prefix + "a", "stored", None),
        (article(2, " A", prefix + "a!"), "A" + prefix + "a", "duplicate_content", 1),
        (article(3, "A", prefix + "b"), "A" + prefix + "b", "title_taken", 1),
        (
            article(0, "A", prefix + "a", day=TUESDAY),
            "A" + prefix + "a",
            "title_taken",
            1,
        ),
        (article(4, "B", "y \n z", ticker=None), "By z", "incomplete", None),
        (article(5, "Old", None), "Old", "title_in_store", None),
        (article(6, "B", "y z"), "By z", "stored", None),
    ]
    expected = [
        (row[0], hashlib.sha256(content.encode()).hexdigest(), *outcome)
        for row, content, *outcome in cases
    ]
    tables = {
        "articles": [case[0] for case in cases] * 2,
        "sentiment_scores": [(1, "U", "Old")],
    }
    assert_rows_equal(run(articles.article_dispositions, **tables), expected)


def test_story_groups(run):
    linked_articles = [
        article(3, "A", url="u", day=TUESDAY),
        article(4, "B", url="u", ticker="U"),
    ]
    linked_articles += [article(5, " B\x1c", ticker=None)] * 2
    isolated_articles = [
        article(1, "No Title", url=""),
        article(2, "No Title", url=""),
        article(6, "b"),
    ]
    expected = [(n, 3, 3, 2, MONDAY) for n in (3, 4, 5)] + [
        (n, n, 1, 1, MONDAY) for n in (1, 2, 6)
    ]
    assert_rows_equal(
        run(articles.story_groups, articles=linked_articles + isolated_articles),
        expected,
    )


def test_article_revisions(run):
    history = [
        (5, "A", "x y"),
        (6, " A", "x\ny"),
        (7, "A", " "),
        (8, "a", "x y"),
        (9, "a", "z"),
    ]
    rows = [article(*version, url="u") for version in history] * 2
    rows += [
        article(1, "A", "x y", "u", day=TUESDAY),
        article(2, "A", "x y", "v"),
        article(3, "A"),
    ]
    assert_rows_equal(
        run(articles.article_revisions, articles=rows),
        [
            ("u", 1, "A", "x y", 5, MONDAY, MONDAY, 2, "first"),
            ("u", 2, "a", "x y", 8, MONDAY, MONDAY, 1, "title"),
            ("u", 3, "a", "z", 9, MONDAY, TUESDAY, 1, "text"),
            ("u", 4, "A", "x y", 1, TUESDAY, None, 1, "both"),
            ("v", 1, "A", "x y", 2, MONDAY, None, 1, "first"),
        ],
    )


def test_fetch_failure_report(run):
    requests = [
        (MONDAY, "http://A.example/1", None, None),
        (MONDAY, "http://A.example/1", 399, ""),
        (MONDAY, "http://a.example?2", 400, "error page"),
        (MONDAY, "http://a.example#3", 200, None),
        (TUESDAY, "http://a.example?2", 200, "page"),
        (TUESDAY, "a.example/1", 500, None),
    ]
    rows = [
        (fetch_id, day, url, utc_datetime(2024, 1, 1), status, None, html)
        for fetch_id, (day, url, status, html) in enumerate(requests)
    ]
    assert_rows_equal(
        run(crawling.fetch_failure_report, page_fetches=rows),
        [
            (MONDAY, "a.example", 4, 1, 1, 3, 2),
            (TUESDAY, "a.example", 1, 0, 0, 1, 0),
            (TUESDAY, "", 1, 0, 1, 1, 1),
        ],
    )
