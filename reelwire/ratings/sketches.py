"""Audience overlap between the most rated titles, estimated with mergeable theta sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.ranking import top_k
from reelwire.operators.skew import lookup_join
from reelwire.ratings import totals
from reelwire.scratch import materialize

NUM_TOP_TITLES = 100
# 2**14 entries keep an intersection's standard error under 0.8% of the union.
SKETCH_BITS = 14


def estimate_shared_audiences(
    ratings: DataFrame, movies: DataFrame, k: int = NUM_TOP_TITLES
) -> DataFrame:
    """Estimate the number of shared raters for each pair of the ``k`` most rated titles.

    Raters are aggregated into one theta sketch per title, which avoids shuffling ratings for a
    self-join. The cost of comparing sketches is independent of the number of ratings.
    """
    most_rated = top_k(
        totals.aggregate_ratings_by_title(ratings, movies),
        [F.desc("rating_count"), "title"],
        k,
    )
    ranks = most_rated.select("title", "rank")
    top_movies = materialize(lookup_join(totals.titles(movies), ranks, "title"))
    sketches = materialize(
        lookup_join(ratings.filter(F.col("rating").isNotNull()), top_movies, "movie_id")
        .groupBy("rank", "title")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS))
    )
    later_ranks = F.explode(F.sequence(F.col("rank_a") + 1, F.lit(k)))
    overlap_estimate = F.theta_sketch_estimate(
        F.theta_intersection("raters_a", "raters_b")
    )
    return (
        sketches.toDF("rank_a", "a", "raters_a")
        .filter(F.col("rank_a") < k)
        .withColumn("rank_b", later_ranks)
        .join(sketches.toDF("rank_b", "b", "raters_b"), "rank_b")
        .select(F.least("a", "b"), F.greatest("a", "b"), overlap_estimate)
        .toDF("title_a", "title_b", "shared_estimate")
    )
