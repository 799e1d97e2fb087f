"""Rank titles related to a target using a random walk with restart on the user-title graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.adjacency import edges_by, iterate
from reelwire.ratings.matrix import RatingMatrix
from reelwire.scratch import materialize_with_metrics

ITERATIONS = 10
RESTART_PROBABILITY = 0.15


def rank_related_titles(
    matrix: RatingMatrix,
    target: str,
    iterations: int = ITERATIONS,
    restart_prob: float = RESTART_PROBABILITY,
) -> DataFrame:
    """Compute personalised PageRank for the titles reachable from ``target`` through user likes.

    Each iteration propagates weight from titles to the users who like them and back, restarting at
    the target with probability ``restart_prob``. Title pairs are never generated, so an iteration
    is linear in the number of likes. Every edge is used in every iteration, so the edge count in
    each aggregation equals the node's degree.
    """
    target_row = matrix.titles.filter(F.col("title") == target).head()
    target_indicator = (
        F.col("title_id").eqNullSafe(target_row and target_row.title_id).cast("double")
    )
    fan_count = F.count("*").alias("fan_count")
    initial_weights, metrics = materialize_with_metrics(
        matrix.likes.groupBy("title_id").agg(
            target_indicator.alias("weight"), fan_count
        ),
        total=F.sum("weight"),
    )

    with edges_by(matrix.likes, "title_id") as to_users, edges_by(
        matrix.likes, "user_id"
    ) as to_titles:

        def propagate_weights(title_weights: DataFrame) -> DataFrame:
            title_contribs = title_weights.select(
                "title_id", (F.col("weight") / F.col("fan_count")).alias("share")
            )
            user_contribs = (
                to_users(title_contribs)
                .groupBy("user_id")
                .agg(F.avg("share").alias("share"))
            )
            weight = (1 - restart_prob) * F.sum(
                "share"
            ) + restart_prob * target_indicator
            return (
                to_titles(user_contribs)
                .groupBy("title_id")
                .agg(weight.alias("weight"), fan_count)
            )

        weights = iterate(
            initial_weights, propagate_weights, iterations if metrics["total"] else 0
        )

    reachable_titles = weights.filter(F.col("weight") > 0).join(
        matrix.titles, "title_id"
    )
    return reachable_titles.select("title", "weight", "fan_count")
