"""Queries for the top-rated titles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelwire.queries import shared_sql as sql
from reelwire.queries.defaults import (
    BACKFILL_MONTHS,
    BACKFILL_START,
    resolve_output_folder,
)
from reelwire.ratings import top_rated
from reelwire.ratings.totals import MIN_RATINGS
from reelwire.sources.inputs import read_inputs
from reelwire.sources.tables import publish


def top_rated_movies(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_RATINGS,
    k: int = top_rated.LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Publish the top ``k`` titles by mean rating, requiring at least ``min_count`` ratings."""
    ratings, movies = read_inputs(spark, data_dir, "ratings", "movies")
    report = top_rated.top_rated_movies(ratings, movies, min_count, k)
    return publish(report, f"{resolve_output_folder(spark, output)}/top_rated_movies")


TOP_RATED_MOVIES_SQL = f"""
WITH {sql.TITLE_RATINGS_CTE}, means AS (SELECT title, {sql.MEAN_AND_COUNT} FROM titled GROUP BY title)
SELECT (row_number() OVER (ORDER BY mean_rating DESC, title))::INT AS rank, *
FROM means WHERE rating_count >= 35 QUALIFY rank <= 20
"""


def _build_top_rated_sql(keys: str, from_clause: str) -> str:
    return f"""
SELECT {keys},
    (row_number() OVER (PARTITION BY {keys} ORDER BY mean_rating DESC, title))::INT AS rank,
    title, mean_rating, rating_count
FROM (SELECT {keys}, title, {sql.MEAN_AND_COUNT} FROM {from_clause} GROUP BY ALL)
WHERE rating_count >= 35 QUALIFY rank <= 20
"""


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated titles for each genre."""
    return top_rated.top_rated_by_genre(
        *read_inputs(spark, data_dir, "ratings", "movies")
    )


TOP_RATED_BY_GENRE_SQL = (
    f"WITH {sql.TITLE_RATINGS_CTE}, {sql.GENRES_CTE}"
    + _build_top_rated_sql("genre", "titled JOIN genres USING (movie_id, title)")
)


def top_rated_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated titles for each occupation and age group."""
    tables = read_inputs(spark, data_dir, "users", "ratings", "movies")
    return top_rated.top_rated_by_segment(*tables)


TOP_RATED_BY_SEGMENT_SQL = (
    f"WITH {sql.TITLE_RATINGS_CTE}, {sql.SEGMENTS_CTE}"
    + _build_top_rated_sql(
        "occupation, age_group", "titled JOIN segments USING (user_id)"
    )
)


def top_rated_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = BACKFILL_START,
    months: int = BACKFILL_MONTHS,
) -> DataFrame:
    """Backfill the top-rated titles as of the end of each month in the range."""
    ratings, movies = read_inputs(spark, data_dir, "ratings", "movies")
    return top_rated.top_rated_backfill(ratings, movies, first_month, months)


TOP_RATED_BACKFILL_SQL = f"""
WITH {sql.TITLE_RATINGS_CTE},
months AS (SELECT last_day(DATE '2021-01-01' + to_months(i::INT)) AS month_end FROM range(36) t(i))
{_build_top_rated_sql("month_end", "titled JOIN months ON unix_timestamp < epoch(month_end + 1)")}
"""
