"""Intermediate results of the rating reports, for tracing how a metric was computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions import numbers
from reelwire.operators import ranking
from reelwire.queries import shared_sql as sql
from reelwire.queries.audience import SEGMENT_GENRE_COUNTS_DENSE_SQL
from reelwire.queries.defaults import TARGET_TITLE, resolve_output_folder
from reelwire.queries.similarity import TARGET_CORRELATIONS_SQL, target_correlations
from reelwire.ratings import audience, genres, matrix, similarity, totals
from reelwire.ratings.top_rated import LIST_LENGTH, best_first
from reelwire.sources.inputs import read_input, read_inputs
from reelwire.sources.tables import publish

_ALL_TABLES = ("users", "ratings", "movies")
_TARGET_SCORES_CTE = f"""{sql.MATRIX_CELLS_CTE}, {sql.build_correlations_cte(f"a.title = {sql.TARGET}")}"""


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean age per occupation."""
    return audience.mean_age_by_occupation(
        read_input(spark, data_dir, "users"), digits=None
    )


GROUP_MEAN_SQL = """
SELECT occupation, sum(age)::DOUBLE / count(age) AS mean_age
FROM users WHERE occupation IS NOT NULL GROUP BY occupation
"""


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum age, which determines the upper edge of the last age bin."""
    return audience.age_group_bins(read_input(spark, data_dir, "users")).agg(
        F.max("max_age").alias("max_age")
    )


GLOBAL_MAX_SQL = "SELECT max(age) AS max_age FROM users"


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's occupation and age group."""
    return audience.get_user_demographics(read_input(spark, data_dir, "users"))


BUCKETIZE_SQL = f"SELECT user_id, occupation, {sql.AGE_GROUP} AS age_group FROM users"


def select_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the movie ID and the flag columns for known genres."""
    movies = read_input(spark, data_dir, "movies")
    return movies.select("movie_id", *genres.get_known_genre_flags(movies).values())


SELECT_FLAG_COLUMNS_SQL = """
SELECT movie_id, COLUMNS('genre_') FROM (SELECT * EXCLUDE (genre_unknown) FROM movies)
"""


def unpivot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per movie and genre flag, regardless of the flag's value."""
    return select_flag_columns(spark, data_dir).unpivot(
        "movie_id", None, "flag", "is_genre"
    )


UNPIVOT_FLAGS_SQL = (
    f"WITH {sql.GENRE_FLAGS_CTE} SELECT movie_id, flag, is_genre FROM flags"
)


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the genre flags whose value is exactly 1."""
    return (
        unpivot_flags(spark, data_dir).filter(F.col("is_genre") == 1).drop("is_genre")
    )


FILTER_FLAG_SQL = (
    f"WITH {sql.GENRE_FLAGS_CTE} SELECT movie_id, flag FROM flags WHERE is_genre = 1"
)


def replace_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the genre name used in reports by removing the prefix from each set flag."""
    genre_name = F.replace("flag", F.lit(genres.GENRE_PREFIX))
    return filter_flag(spark, data_dir).withColumn("genre", genre_name)


REPLACE_LITERAL_SQL = (
    f"SELECT *, replace(flag, 'genre_', '') AS genre FROM ({FILTER_FLAG_SQL})"
)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre reports' input: one row per rating and genre, with the user's segment."""
    users, ratings, movies = read_inputs(spark, data_dir, *_ALL_TABLES)
    genre_ratings = genres.explode_ratings_by_genre(
        audience.get_user_segments(users), ratings, movies
    )
    return genre_ratings.select(
        "user_id", "movie_id", "rating", *audience.SEGMENT_KEYS, "genre"
    )


JOIN_STAR_SQL = f"""
WITH {sql.GENRE_RATINGS_CTE} SELECT user_id, movie_id, rating, occupation, age_group, genre FROM entries
"""


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per segment and genre, omitting empty groups."""
    return genres.segment_genre_counts(*read_inputs(spark, data_dir, *_ALL_TABLES))


GROUP_SIZE_SQL = f"""
WITH {sql.GENRE_RATINGS_CTE}
SELECT occupation, age_group, genre, count(*) AS rating_count FROM entries GROUP BY ALL
"""


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-rated genre per segment; segments with no ratings get a count of 0."""
    tables = read_inputs(spark, data_dir, *_ALL_TABLES)
    return genres.top_genre_by_segment(*tables, include_empty=True)


TOP_PER_GROUP_SQL = f"""
SELECT * FROM ({SEGMENT_GENRE_COUNTS_DENSE_SQL})
QUALIFY row_number() OVER (PARTITION BY occupation, age_group ORDER BY rating_count DESC, genre) = 1
"""


def join_ratings_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to movie titles, excluding null ratings and titles."""
    title_ratings = matrix.titled_ratings(
        *read_inputs(spark, data_dir, "ratings", "movies")
    )
    return title_ratings.select("user_id", "movie_id", "title", "rating")


JOIN_RATINGS_MOVIES_SQL = (
    f"WITH {sql.TITLE_RATINGS_CTE} SELECT user_id, movie_id, title, rating FROM titled"
)


def filter_min_support(
    spark: SparkSession, data_dir: str, min_count: int = totals.MIN_RATINGS
) -> DataFrame:
    """Compute the mean rating and count for titles with at least ``min_count`` ratings."""
    title_totals = totals.aggregate_ratings_by_title(
        *read_inputs(spark, data_dir, "ratings", "movies")
    )
    return totals.compute_means_with_min_support(title_totals, min_count)


def group_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and count for every rated title."""
    return filter_min_support(spark, data_dir, min_count=1)


GROUP_MEAN_COUNT_SQL = f"""
WITH {sql.TITLE_RATINGS_CTE} SELECT title, {sql.MEAN_AND_COUNT} FROM titled GROUP BY title
"""
FILTER_MIN_SUPPORT_SQL = f"{GROUP_MEAN_COUNT_SQL} HAVING count(*) >= 35"


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each title's mean rating to two decimal places (half to even, as for mean ages)."""
    rounded_mean = numbers.round_half_even(F.col("mean_rating"), 2)
    return group_mean_count(spark, data_dir).withColumn("mean_rating", rounded_mean)


ROUND_HALF_EVEN_SQL = f"""
SELECT * REPLACE (round_even(mean_rating * 100, 0) / 100 AS mean_rating)
FROM ({GROUP_MEAN_COUNT_SQL})
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated titles by descending mean rating."""
    return ranking.add_global_row_number(
        group_mean_count(spark, data_dir), best_first(), "position"
    )[0]


SORT_ROWS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY mean_rating DESC, title) AS position
FROM ({GROUP_MEAN_COUNT_SQL})
"""


def top_k(spark: SparkSession, data_dir: str, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` titles by rating count."""
    return ranking.top_k(
        group_mean_count(spark, data_dir), [F.desc("rating_count"), "title"], k
    )


TOP_K_SQL = f"""
SELECT (row_number() OVER (ORDER BY rating_count DESC, title))::INT AS rank, *
FROM ({GROUP_MEAN_COUNT_SQL}) QUALIFY rank <= 20
"""


def write_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full ranking of titles that meet the minimum rating count."""
    ranked, _ = ranking.add_global_row_number(
        filter_min_support(spark, data_dir), best_first(), "position"
    )
    return publish(ranked, f"{resolve_output_folder(spark, output)}/title_ranking")


WRITE_REPORT_SQL = f"{SORT_ROWS_SQL} WHERE rating_count >= 35"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count per title as ``strength``."""
    ratings, movies = read_inputs(spark, data_dir, "ratings", "movies")
    return similarity.count_ratings_by_title(similarity.to_unit_totals(ratings), movies)


GROUP_COUNT_SQL = f"WITH {sql.MATRIX_CELLS_CTE} SELECT * FROM strengths"


def split_target(
    spark: SparkSession, data_dir: str, target: str = TARGET_TITLE
) -> DataFrame:
    """Select the target title's column from the rating matrix."""
    ratings, movies = read_inputs(spark, data_dir, "ratings", "movies")
    return matrix.wide_matrix(ratings, movies, {"rating": target})


SPLIT_TARGET_SQL = f"WITH {sql.MATRIX_CELLS_CTE} SELECT user_id, rating FROM cells WHERE title = {sql.TARGET}"


def join_co_raters(
    spark: SparkSession, data_dir: str, target: str = TARGET_TITLE
) -> DataFrame:
    """Join each rating matrix entry to the same user's rating of the target title."""
    ratings, movies = read_inputs(spark, data_dir, "ratings", "movies")
    target_movies = movies.filter(F.col("title") == target)
    return similarity.build_co_ratings(
        similarity.to_unit_totals(ratings), movies, target_movies
    )


JOIN_CO_RATERS_SQL = f"""
WITH {sql.MATRIX_CELLS_CTE}
SELECT user_id, a.title AS target, b.title, a.rating AS target_rating, b.rating
FROM cells a JOIN cells b USING (user_id) WHERE a.title = {sql.TARGET}
"""


def pearson_by_item(
    spark: SparkSession, data_dir: str, target: str = TARGET_TITLE
) -> DataFrame:
    """Compute each co-rated title's Pearson correlation with the target; null if undefined."""
    return similarity.compute_correlations(
        join_co_raters(spark, data_dir, target)
    ).select("title", "score")


PEARSON_BY_ITEM_SQL = f"WITH {_TARGET_SCORES_CTE} SELECT title, score FROM scores"


def drop_undefined(
    spark: SparkSession, data_dir: str, target: str = TARGET_TITLE
) -> DataFrame:
    """Return the non-null correlations with the target."""
    return pearson_by_item(spark, data_dir, target).dropna(subset="score")


DROP_UNDEFINED_SQL = f"{PEARSON_BY_ITEM_SQL} WHERE score IS NOT NULL"


def join_strength(
    spark: SparkSession, data_dir: str, target: str = TARGET_TITLE
) -> DataFrame:
    """Join the non-null correlations to each title's rating count."""
    correlations = drop_undefined(spark, data_dir, target)
    return correlations.join(group_count(spark, data_dir), "title", "left")


JOIN_STRENGTH_SQL = f"""
SELECT * FROM ({DROP_UNDEFINED_SQL}) LEFT JOIN ({GROUP_COUNT_SQL}) USING (title)
"""


def co_occurrence(
    spark: SparkSession, data_dir: str, target: str = TARGET_TITLE
) -> DataFrame:
    """Count each title's co-raters with the target; the target itself gets 0."""
    return target_correlations(spark, data_dir, target).select("title", "co_occurrence")


CO_OCCURRENCE_SQL = f"SELECT title, co_occurrence FROM ({TARGET_CORRELATIONS_SQL})"
