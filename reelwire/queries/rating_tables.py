"""Queries that reshape, upsert and validate the ratings."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.dates import epoch_seconds
from reelwire.queries import shared_sql as sql
from reelwire.queries.defaults import (
    COMPARED_TITLE,
    MATRIX_COLUMNS,
    SECOND_DELIVERY_START,
    TARGET_TITLE,
    resolve_output_folder,
)
from reelwire.ratings import matrix
from reelwire.ratings.enrich import enrich_ratings
from reelwire.ratings.latest import upsert_ratings
from reelwire.ratings.quality import quality_report
from reelwire.sources.inputs import read_input, read_inputs
from reelwire.sources.tables import publish


def ratings_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ratings enriched with user and movie attributes."""
    enriched = enrich_ratings(
        *read_inputs(spark, data_dir, "users", "ratings", "movies")
    )
    return publish(enriched, f"{resolve_output_folder(spark, output)}/ratings_enriched")


RATINGS_ENRICHED_SQL = f"""
WITH {sql.GENRES_CTE},
lists AS (SELECT movie_id, string_agg(genre, '|' ORDER BY genre) AS names FROM genres GROUP BY ALL)
SELECT user_id, movie_id, rating, unix_timestamp, age, {sql.AGE_GROUP} AS age_group, sex,
    occupation, title, coalesce(names, '') AS genres
FROM ratings JOIN users USING (user_id) JOIN movies USING (movie_id)
LEFT JOIN lists USING (movie_id)
"""


def title_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating, rating count and distinct rater count per rated title."""
    return matrix.title_rating_stats(*read_inputs(spark, data_dir, "ratings", "movies"))


TITLE_RATING_STATS_SQL = f"""
WITH {sql.TITLE_RATINGS_CTE}
SELECT title, {sql.MEAN_AND_COUNT}, count(DISTINCT user_id) AS rater_count
FROM titled GROUP BY title
"""


def user_title_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the sparse matrix of each user's mean rating per title."""
    rating_matrix = matrix.user_title_matrix(
        *read_inputs(spark, data_dir, "ratings", "movies")
    )
    return publish(
        rating_matrix, f"{resolve_output_folder(spark, output)}/user_title_matrix"
    )


USER_TITLE_MATRIX_SQL = f"WITH {sql.MATRIX_CELLS_CTE} SELECT * FROM cells"


def rating_matrix_wide(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = MATRIX_COLUMNS
) -> DataFrame:
    """Pivot ratings to one row per user; ``columns`` maps output column names to titles."""
    return matrix.wide_matrix(
        *read_inputs(spark, data_dir, "ratings", "movies"), columns
    )


_PIVOTED_TITLES = ", ".join(
    f"'{title}' AS {name}" for name, title in MATRIX_COLUMNS.items()
)
RATING_MATRIX_WIDE_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE}
SELECT * FROM cells PIVOT (max(rating) FOR title IN ({_PIVOTED_TITLES}) GROUP BY user_id)
WHERE coalesce({", ".join(MATRIX_COLUMNS)}) IS NOT NULL
"""


def intersect_raters(
    spark: SparkSession,
    data_dir: str,
    title_a: str = TARGET_TITLE,
    title_b: str = COMPARED_TITLE,
) -> DataFrame:
    """Return the users who rated both titles."""
    return matrix.shared_raters(
        *read_inputs(spark, data_dir, "ratings", "movies"), title_a, title_b
    )


INTERSECT_RATERS_SQL = f"""
WITH {sql.TITLE_RATINGS_CTE}
SELECT user_id FROM titled WHERE title = {sql.TARGET}
INTERSECT SELECT user_id FROM titled WHERE title = '{COMPARED_TITLE}'
"""


def latest_ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    second_delivery: date = SECOND_DELIVERY_START,
    output: str | None = None,
) -> DataFrame:
    """Load older ratings into the latest-ratings table, then upsert the newer batch."""
    ratings = read_input(spark, data_dir, "ratings")
    path = f"{resolve_output_folder(spark, output)}/latest_ratings"
    timestamp = F.col("unix_timestamp")
    cutoff = epoch_seconds(second_delivery)
    upsert_ratings(ratings.filter(timestamp.isNull() | (timestamp < cutoff)), path)
    return upsert_ratings(ratings.filter(timestamp >= cutoff), path)


LATEST_RATINGS_UPSERT_SQL = """
SELECT * FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY unix_timestamp DESC NULLS LAST, rating DESC) = 1
"""


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows the reports would silently drop, merge or double-count, per quality check."""
    return quality_report(*read_inputs(spark, data_dir, "users", "ratings", "movies"))


RATINGS_QUALITY_REPORT_SQL = """
WITH checks AS (
    SELECT 'ratings' AS table_name, count(*) AS checked_rows,
        count(*) - count(rating) AS null_rating,
        count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS rating_out_of_range,
        count(*) - count(unix_timestamp) AS null_timestamp,
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM users)) AS unknown_user,
        count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
        count(*) - count(DISTINCT (user_id, movie_id, rating, unix_timestamp)) AS repeated_row,
        count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair
    FROM ratings
    UNION ALL BY NAME
    SELECT 'movies' AS table_name, count(*) AS checked_rows,
        count(*) - count(title) AS null_title,
        count(*) FILTER (namesakes > 1) AS shared_title,
        count(*) FILTER (bad) AS bad_genre_flag
    FROM (SELECT title, count(title) OVER (PARTITION BY title) AS namesakes,
              greatest(UNPACK(coalesce(COLUMNS('genre_'), 2))) > 1
              OR least(UNPACK(COLUMNS('genre_'))) < 0 AS bad FROM movies)
    UNION ALL BY NAME
    SELECT 'users' AS table_name, count(*) AS checked_rows,
        count(*) FILTER (age IS NULL OR age < 20) AS no_age_group,
        count(*) - count(occupation) AS null_occupation
    FROM users)
SELECT check_name, table_name, failed_rows, checked_rows
FROM checks UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
"""
