"""Queries on users, genres and audience segments."""

from pyspark.sql import DataFrame, SparkSession

from reelwire.queries import shared_sql as sql
from reelwire.queries.defaults import resolve_output_folder
from reelwire.ratings import audience, genres
from reelwire.sources.inputs import read_input, read_inputs
from reelwire.sources.tables import publish


def mean_age_by_occupation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the mean user age per occupation, rounded to two decimal places."""
    report = audience.mean_age_by_occupation(read_input(spark, data_dir, "users"))
    return publish(
        report, f"{resolve_output_folder(spark, output)}/mean_age_by_occupation"
    )


MEAN_AGE_BY_OCCUPATION_SQL = """
SELECT occupation, round_even(sum(age)::DOUBLE / count(age) * 100, 0) / 100 AS mean_age
FROM users WHERE occupation IS NOT NULL GROUP BY occupation
"""


def age_group_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bin edges and user counts per age group, with a row for unbinned users."""
    return audience.age_group_bins(read_input(spark, data_dir, "users"))


AGE_GROUP_BINS_SQL = f"""
WITH bins(age_group, lower_edge, upper_edge) AS (
    VALUES ('20-25', 19, 25), ('26-35', 25, 35), ('36-45', 35, 45), ('none', NULL, NULL)
    UNION ALL SELECT '46+', 45, greatest(max(age)::BIGINT + 1, 46) FROM users)
SELECT age_group, lower_edge::BIGINT AS lower_edge, upper_edge, count(user_id) AS user_count,
    min(age) AS min_age, max(age) AS max_age
FROM bins LEFT JOIN users ON age_group = coalesce({sql.AGE_GROUP}, 'none') GROUP BY ALL
"""


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre flags into one row per movie and genre."""
    return genres.explode_movie_genres(read_input(spark, data_dir, "movies"))


MOVIE_GENRES_SQL = f"WITH {sql.GENRES_CTE} SELECT * FROM genres"


def top_genre_by_segment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the most-rated genre for each occupation and age group."""
    tables = read_inputs(spark, data_dir, "users", "ratings", "movies")
    report = genres.top_genre_by_segment(*tables)
    return publish(
        report, f"{resolve_output_folder(spark, output)}/top_genre_by_segment"
    )


TOP_GENRE_BY_SEGMENT_SQL = f"""
WITH {sql.GENRE_RATINGS_CTE}
SELECT occupation, age_group, genre, count(*) AS rating_count
FROM entries GROUP BY occupation, age_group, genre
QUALIFY row_number() OVER (PARTITION BY occupation, age_group ORDER BY count(*) DESC, genre) = 1
"""


def segment_genre_counts_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings for every occupation, age group and genre, including zero counts."""
    return genres.dense_genre_counts(
        *read_inputs(spark, data_dir, "users", "ratings", "movies")
    )


SEGMENT_GENRE_COUNTS_DENSE_SQL = f"""
WITH {sql.GENRES_CTE},
counts AS (
    SELECT occupation, {sql.AGE_GROUP} AS age_group, genre, count(*) AS n
    FROM ratings JOIN users USING (user_id) JOIN genres USING (movie_id) GROUP BY ALL),
segments AS (
    SELECT DISTINCT occupation, unnest(['20-25', '26-35', '36-45', '46+']) AS age_group
    FROM counts WHERE occupation IS NOT NULL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT genre) FROM counts)) AS genre FROM segments)
SELECT occupation, age_group, genre, coalesce(n, 0) AS rating_count
FROM grid LEFT JOIN counts USING (occupation, age_group, genre)
"""


def best_rated_genre_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre with the highest mean rating for each occupation and age group."""
    tables = read_inputs(spark, data_dir, "users", "ratings", "movies")
    return genres.best_rated_genre_by_segment(*tables)


BEST_RATED_GENRE_BY_SEGMENT_SQL = f"""
WITH {sql.GENRE_RATINGS_CTE},
means AS (
    SELECT occupation, age_group, genre, {sql.MEAN_AND_COUNT}
    FROM entries WHERE rating IS NOT NULL GROUP BY ALL),
overall AS (
    SELECT genre, sum(rating)::DOUBLE / count(rating) AS genre_mean FROM entries GROUP BY genre)
SELECT * FROM means JOIN overall USING (genre) WHERE rating_count >= 35
QUALIFY row_number() OVER (PARTITION BY occupation, age_group ORDER BY mean_rating DESC, genre) = 1
"""


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct rater count per occupation, age group and genre."""
    return genres.estimate_segment_reach(
        *read_inputs(spark, data_dir, "users", "ratings", "movies")
    )


EXACT_SEGMENT_REACH_SQL = f"""
WITH {sql.GENRE_RATINGS_CTE}
SELECT occupation, age_group, genre, count(*) AS rating_count, count(DISTINCT user_id) AS users
FROM entries GROUP BY ALL
"""
