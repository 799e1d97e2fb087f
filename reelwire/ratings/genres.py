"""Movie genres and genre rating statistics by audience segment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.operators.frames import estimate_num_partitions
from reelwire.operators.lists import cross_join_entries
from reelwire.operators.ranking import keep_first
from reelwire.operators.skew import lookup_join
from reelwire.ratings.audience import (
    AGE_GROUPS,
    SEGMENT_KEYS,
    get_user_demographics,
    get_user_segments,
)
from reelwire.ratings.totals import (
    MIN_RATINGS,
    roll_up_totals,
    mean_rating,
    compute_means_with_min_support,
)
from reelwire.scratch import materialize

GENRE_PREFIX = "genre_"
UNKNOWN_GENRE = "unknown"
REACH_STANDARD_ERROR = 0.02


def get_all_genre_flags(movies: DataFrame) -> dict[str, Column]:
    """Map genres to flag columns, sorted by name. New flag columns are detected by prefix."""
    flag_cols = [name for name in movies.columns if GENRE_PREFIX in name]
    col_by_genre = {name.replace(GENRE_PREFIX, ""): name for name in flag_cols}
    return {genre: F.col(f"`{col_by_genre[genre]}`") for genre in sorted(col_by_genre)}


def get_known_genre_flags(movies: DataFrame) -> dict[str, Column]:
    """Return the genre flag columns, excluding ``unknown``."""
    return {
        genre: flag
        for genre, flag in get_all_genre_flags(movies).items()
        if genre != UNKNOWN_GENRE
    }


def build_genre_array(movies: DataFrame) -> Column:
    """Build a sorted array of the known genres whose flag is exactly 1."""
    genre_exprs = [
        F.when(flag == 1, genre)
        for genre, flag in get_known_genre_flags(movies).items()
    ]
    return F.array_compact(F.array(*genre_exprs).cast("array<string>")).alias("genres")


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and genre."""
    return movies.select(
        "movie_id", F.explode(build_genre_array(movies)).alias("genre"), "title"
    )


def explode_ratings_by_genre(
    groups: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return one row per rating and genre, with the user's columns from ``groups``.

    Genres are joined and exploded last, so only narrow rating rows are shuffled and the
    exploded rows feed directly into the caller's partial aggregation.
    """
    with_groups = lookup_join(
        ratings.select("user_id", "movie_id", "rating"), groups, "user_id"
    )
    genres = movies.select("movie_id", build_genre_array(movies))
    joined = lookup_join(with_groups, genres, "movie_id", keys_from=ratings)
    return joined.withColumn("genre", F.explode("genres")).drop("genres")


def _sum_by_segment_and_genre(
    groups: DataFrame, ratings: DataFrame, movies: DataFrame, **measures: Column
) -> DataFrame:
    """Sum ``measures`` over the ratings of each segment and genre.

    Both joins process narrow rows in partitions of bounded size, and each task holds
    aggregation state only for the output groups.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    projected = ratings.withColumns(measures).select("user_id", "movie_id", *measures)
    num_partitions = estimate_num_partitions(projected)
    with_groups = lookup_join(projected, groups, "user_id", tasks=num_partitions)
    genres = movies.select("movie_id", build_genre_array(movies))
    joined = lookup_join(
        with_groups, genres, "movie_id", keys_from=projected, tasks=num_partitions
    )
    exploded = joined.withColumn("genre", F.explode("genres"))
    return exploded.groupBy(*SEGMENT_KEYS, "genre").agg(*sum_exprs)


def get_most_rated_genre(counts: DataFrame) -> DataFrame:
    """Return the row with the highest rating count per segment, breaking ties by genre name."""
    return keep_first(counts, SEGMENT_KEYS, [F.desc("rating_count"), "genre"])


def segment_genre_counts(
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    age_groups: Mapping[str, int] = AGE_GROUPS,
) -> DataFrame:
    """Count ratings by segment and genre, omitting combinations with no ratings."""
    return _sum_by_segment_and_genre(
        get_user_segments(users, age_groups), ratings, movies, rating_count=F.lit(1)
    )


def dense_genre_counts(
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    age_groups: Mapping[str, int] = AGE_GROUPS,
) -> DataFrame:
    """Return zero-filled counts for every age group and every observed occupation and genre."""
    demographics = get_user_demographics(users, age_groups)
    counts = materialize(
        _sum_by_segment_and_genre(demographics, ratings, movies, rating_count=F.lit(1))
    )
    segments = counts.select("occupation").dropna().distinct()
    segments = segments.withColumn("age_group", F.explode(F.lit(list(age_groups))))
    grid = cross_join_entries(segments, counts.select("genre").distinct())
    return grid.join(counts, [*SEGMENT_KEYS, "genre"], "left").fillna(
        {"rating_count": 0}
    )


def top_genre_by_segment(
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    age_groups: Mapping[str, int] = AGE_GROUPS,
    include_empty: bool = False,
) -> DataFrame:
    """Return each segment's most rated genre. ``include_empty`` adds segments with no ratings."""
    count_fn = dense_genre_counts if include_empty else segment_genre_counts
    return get_most_rated_genre(count_fn(users, ratings, movies, age_groups))


def best_rated_genre_by_segment(
    users: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    min_count: int = MIN_RATINGS,
) -> DataFrame:
    """Return each segment's highest-rated genre, with that genre's mean across all segments."""
    valid_ratings = ratings.dropna(subset=["rating"])
    measures = {"rating_sum": F.col("rating"), "rating_count": F.lit(1)}
    totals = materialize(
        _sum_by_segment_and_genre(
            get_user_segments(users), valid_ratings, movies, **measures
        )
    )
    genre_means = roll_up_totals(totals, "genre").select(
        "genre", mean_rating().alias("genre_mean")
    )
    top_genres = keep_first(
        compute_means_with_min_support(totals, min_count),
        SEGMENT_KEYS,
        [F.desc("mean_rating"), "genre"],
    )
    return lookup_join(top_genres, genre_means, "genre").select(
        *top_genres.columns, "genre_mean"
    )


def estimate_segment_reach(
    users: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count ratings (exact) and distinct users (HyperLogLog estimate) per segment and genre."""
    reach = F.approx_count_distinct("user_id", REACH_STANDARD_ERROR)
    return (
        explode_ratings_by_genre(get_user_segments(users), ratings, movies)
        .groupBy(*SEGMENT_KEYS, "genre")
        .agg(F.count("*").alias("rating_count"), reach.alias("user_estimate"))
    )
