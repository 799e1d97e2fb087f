"""Find titles whose ratings correlate with those of given target titles.

Only users who rated a target contribute, so the cost is linear in the number of ratings: their
rows are selected first, averaged per title, and reduced to moments before the shuffle by title.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.functions import moments
from reelwire.operators.frames import can_broadcast, estimate_num_partitions
from reelwire.operators.ranking import SortOrder, top_k, top_k_per_group
from reelwire.operators.skew import HotKeys, lookup_join, rows_per_task
from reelwire.ratings import totals
from reelwire.ratings.top_rated import LIST_LENGTH, best_titles
from reelwire.scratch import materialize

# Minimum number of users who must have rated both titles for a correlation to be reported.
MIN_CO_OCCURRENCE = 50
NUM_NEIGHBOURS = 10

SIMILARITY_COLUMNS = ["title", "score", "co_occurrence", "strength"]


def similarity_sort_order() -> SortOrder:
    return [F.desc("score"), "title"]


def to_unit_totals(ratings: DataFrame) -> DataFrame:
    """Convert each non-null rating to a totals row with a ``rating_count`` of 1."""
    return ratings.filter(F.col("rating").isNotNull()).select(
        "user_id",
        "movie_id",
        F.col("rating").alias("rating_sum"),
        F.lit(1).alias("rating_count"),
    )


def build_co_ratings(
    rating_totals: DataFrame,
    movies: DataFrame,
    target_movies: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each user's mean ratings for every ``(target, title)`` pair they rated.

    ``rating_totals`` holds totals by user and movie and may have multiple rows per key.
    ``hot_keys`` holds its skewed movie ids, if already known.
    """
    targets = totals.titles(target_movies).withColumnRenamed("title", "target")
    num_partitions = estimate_num_partitions(rating_totals)
    target_totals = lookup_join(
        rating_totals,
        targets,
        "movie_id",
        hot=hot_keys,
        measure=True,
        tasks=num_partitions,
    )
    # A popular target has about as many groups as there are users.
    target_totals = target_totals.repartition(num_partitions, "user_id", "target")
    target_means = totals.roll_up_totals(target_totals, "user_id", "target").select(
        "user_id", "target", totals.mean_rating().alias("target_rating")
    )
    with_targets = lookup_join(
        rating_totals, target_means, "user_id", measure=True, tasks=num_partitions
    )
    with_titles = lookup_join(
        with_targets,
        totals.titles(movies),
        "movie_id",
        hot=hot_keys,
        keys_from=rating_totals,
        tasks=num_partitions,
    )
    # Grouping keys are nearly unique, so partial aggregation before the shuffle would waste memory.
    with_titles = with_titles.repartition(num_partitions, "user_id", "title")
    keys = ["user_id", "target", "title", "target_rating"]
    return totals.roll_up_totals(with_titles, *keys).select(
        *keys, totals.mean_rating().alias("rating")
    )


def compute_correlations(
    co_ratings: DataFrame, user_count: Column | int = 1
) -> DataFrame:
    """Compute the Pearson ``score`` and ``co_occurrence``, weighting each row by ``user_count``."""
    moment_cols = moments.of_point(F.col("target_rating"), F.col("rating"), user_count)
    row_moments = co_ratings.select("target", "title", *moment_cols)
    pair_moments = row_moments.groupBy("target", "title").agg(*moments.merged())
    score = moments.pearson().alias("score")
    co_occurrence = F.col("n").alias("co_occurrence")
    return pair_moments.select("target", "title", score, co_occurrence)


def correlate_with_target(
    rating_totals: DataFrame,
    movies: DataFrame,
    target: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute correlations for a single target, including its correlation with itself."""
    return compute_correlations(
        build_co_ratings(
            rating_totals, movies, movies.filter(F.col("title") == target), hot_keys
        )
    )


def count_ratings_by_title(rating_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each title's total number of ratings as ``strength``."""
    title_totals = totals.roll_up_by_title(
        totals.roll_up_totals(rating_totals, "movie_id"), movies
    )
    return title_totals.select("title", F.col("rating_count").alias("strength"))


def _compute_scores_and_strengths(
    ratings: DataFrame, movies: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    """Return the target's correlations and each title's rating count (``strength``).

    If the movies are too large to broadcast, the per-movie counts are reused to detect hot keys.
    """
    unit_totals = movie_totals = to_unit_totals(ratings)
    hot_keys = None
    if not can_broadcast(totals.titles(movies)):
        movie_totals = materialize(totals.roll_up_totals(unit_totals, "movie_id"))
        load = F.col("rating_count") / rows_per_task(ratings.sparkSession)
        hot_keys = HotKeys.by_load(movie_totals, ["movie_id"], load)
    return correlate_with_target(
        unit_totals, movies, target, hot_keys
    ), count_ratings_by_title(movie_totals, movies)


def _filter_candidates(
    scores: DataFrame, min_co_occurrence: int, min_score: float = -1.0
) -> DataFrame:
    return scores.filter(
        (F.col("title") != F.col("target"))
        & (F.col("co_occurrence") >= min_co_occurrence)
        & (F.col("score") >= min_score)
    )


def rank_similar_titles(
    scores: DataFrame,
    title_strengths: DataFrame,
    min_co_occurrence: int = MIN_CO_OCCURRENCE,
    k: int = NUM_NEIGHBOURS,
    min_score: float = -1.0,
) -> DataFrame:
    """Filter one target's ``scores``, join ``title_strengths`` and return the top ``k`` titles."""
    candidates = _filter_candidates(scores, min_co_occurrence, min_score).join(
        title_strengths, "title"
    )
    return top_k(candidates.select(SIMILARITY_COLUMNS), similarity_sort_order(), k)


def similar_movies(
    ratings: DataFrame,
    movies: DataFrame,
    target: str,
    min_co_occurrence: int = MIN_CO_OCCURRENCE,
    k: int = NUM_NEIGHBOURS,
    min_score: float = -1.0,
) -> DataFrame:
    """Return the ``k`` titles most correlated with ``target``, or no rows if it has no ratings."""
    scores, title_strengths = _compute_scores_and_strengths(ratings, movies, target)
    return rank_similar_titles(scores, title_strengths, min_co_occurrence, k, min_score)


def target_correlations(
    ratings: DataFrame, movies: DataFrame, target: str
) -> DataFrame:
    """Return every rated title's score, co-occurrence and strength, with no thresholds applied.

    The target's co-occurrence with itself is set to 0. Returns no rows if the target is unrated.
    """
    scores, title_strengths = _compute_scores_and_strengths(ratings, movies, target)
    scores = materialize(scores)
    co_occurrence = F.when(F.col("title") != target, F.col("co_occurrence"))
    return (
        title_strengths.filter(F.lit(not scores.isEmpty()))
        .join(scores, "title", "left")
        .withColumn("co_occurrence", F.coalesce(co_occurrence, F.lit(0)))
        .select(SIMILARITY_COLUMNS)
    )


def similar_to_top_rated(
    ratings: DataFrame,
    movies: DataFrame,
    num_targets: int = LIST_LENGTH,
    min_count: int = totals.MIN_RATINGS,
    min_co_occurrence: int = MIN_CO_OCCURRENCE,
    k: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return the ``k`` most similar titles per top-rated title, scoring all targets in one pass."""
    title_totals = materialize(totals.aggregate_ratings_by_title(ratings, movies))
    top_titles = best_titles(title_totals, min_count, num_targets).select(
        "rank", "title"
    )
    target_movies = lookup_join(totals.titles(movies), top_titles, "title", "left_semi")
    scores = compute_correlations(
        build_co_ratings(to_unit_totals(ratings), movies, target_movies)
    )
    candidates = _filter_candidates(scores, min_co_occurrence)
    ranked = top_k_per_group(candidates, ["target"], similarity_sort_order(), k)
    return (
        ranked.join(top_titles.toDF("target_rank", "target"), "target")
        .join(title_totals.withColumnRenamed("rating_count", "strength"), "title")
        .select("target_rank", "target", "rank", *SIMILARITY_COLUMNS)
    )
