"""Rating sums and counts, used to pre-aggregate ratings before joins and shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum number of ratings required to report a mean.
MIN_RATINGS = 35


def titles(movies: DataFrame) -> DataFrame:
    """Return movies with a non-null title. Reports group by title, merging ids that share one."""
    return movies.filter(F.col("title").isNotNull()).select("movie_id", "title")


def aggregate_ratings(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate non-null ratings by ``keys`` into ``rating_sum`` and ``rating_count``."""
    return (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("rating").alias("rating_sum"), F.count("*").alias("rating_count"))
    )


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to the coarser grain given by ``keys``."""
    sum_exprs = [F.sum(name).alias(name) for name in ("rating_sum", "rating_count")]
    return totals.groupBy(*keys).agg(*sum_exprs)


def roll_up_by_title(
    movie_totals: DataFrame, movies: DataFrame, *other_keys: str
) -> DataFrame:
    """Roll up per-movie totals by title. Pre-aggregation avoids join skew on popular movies."""
    return roll_up_totals(
        movie_totals.join(titles(movies), "movie_id"), *other_keys, "title"
    )


def aggregate_ratings_by_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return roll_up_by_title(aggregate_ratings(ratings, "movie_id"), movies)


def mean_rating() -> Column:
    return F.col("rating_sum") / F.col("rating_count")


def compute_means_with_min_support(totals: DataFrame, min_count: int) -> DataFrame:
    """Keep groups with at least ``min_count`` ratings and replace the sum with ``mean_rating``."""
    keys = totals.drop("rating_sum", "rating_count").columns
    eligible_totals = totals.filter(F.col("rating_count") >= min_count)
    return eligible_totals.select(
        *keys, mean_rating().alias("mean_rating"), "rating_count"
    )
