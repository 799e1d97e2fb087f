"""Movie recommendations based on latent user groups.

The model is a mixture of multinomials: each user belongs to one group, and each group has its own
distribution over movies. The catalogue is ranked once per group, so the cost of a user's exact
top-k scales with their interaction history, and no user is ever scored against every movie.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.operators.frames import can_broadcast
from reelwire.operators.owner_blocks import Block, owner_blocks
from reelwire.operators.ranking import add_global_row_number, top_k_per_group
from reelwire.operators.skew import HotKeys, rows_per_task
from reelwire.schemas import BIGINT, schema
from reelwire.scratch import materialize
from reelwire.sources.tables import publish, read_table

NUM_GROUPS = 32
ITERATIONS = 4
LIST_LENGTH = 10
# Fraction of a movie's interaction count added evenly across groups to avoid zero probabilities.
SMOOTHING = 0.3
RANKS_PER_ROW = 10_000


def _build_group_array(sql_template: str, groups: int) -> Column:
    """Build an array column by substituting each group index for ``{group}`` in a SQL template."""
    return F.expr(
        f"array({', '.join(sql_template.format(group=n) for n in range(groups))})"
    )


def _predict_groups(block: Block, groups: int) -> np.ndarray:
    """Return each user's most likely group, given the ``log_shares`` of the movies they rated."""
    chunks = [chunk.flatten().to_numpy() for chunk in block.items["log_shares"].chunks]
    best_groups = np.zeros(len(block.owners), np.int64)
    max_log_likelihoods = np.full(len(block.owners), -np.inf)
    for group in range(groups):
        log_shares = np.concatenate([chunk[group::groups] for chunk in chunks])
        log_likelihoods = np.bincount(block.owner_at, log_shares[block.item_at])
        best_groups[log_likelihoods > max_log_likelihoods] = group
        max_log_likelihoods = np.maximum(max_log_likelihoods, log_likelihoods)
    return best_groups


def _assign_users(block: Block, groups: int) -> list:
    """Return user IDs with their predicted groups and interaction counts."""
    return [block.owners, _predict_groups(block, groups), np.bincount(block.owner_at)]


def _count_group_interactions(block: Block, groups: int) -> list:
    """Count interactions per (movie, group) pair."""
    assigned_groups = _predict_groups(block, groups)[block.owner_at]
    pair_keys, counts = np.unique(
        block.item_at.astype(np.int64) * groups + assigned_groups, return_counts=True
    )
    return [
        block.items["movie_id"].take(pair_keys // groups),
        pair_keys % groups,
        counts,
    ]


def _aggregate_movie_counts(
    group_counts: DataFrame, groups: int
) -> tuple[DataFrame, Column]:
    """Return each movie's interaction counts by group and an expression for its ``log_shares``."""
    counts = _build_group_array("sum(if(`group` = {group}, picks, 0))", groups).alias(
        "counts"
    )
    per_movie = group_counts.repartition("movie_id").groupBy("movie_id")
    movie_counts = materialize(per_movie.agg(counts, F.sum("picks").alias("picks")))
    weight_sql = f"(counts[{{group}}] + picks * {SMOOTHING / groups}D)"
    group_totals = movie_counts.select(
        _build_group_array(f"sum({weight_sql})", groups)
    ).head()[0]
    shares = [
        F.expr(weight_sql.format(group=group)) / total
        for group, total in enumerate(group_totals)
    ]
    return movie_counts, F.array(*map(F.log, shares))


def _generate_candidate_ranks(users: DataFrame, max_rank: Column) -> DataFrame:
    """Generate ranks 1 to ``max_rank`` per user, in chunks to avoid skew from long histories."""
    chunk_end = F.least(F.col("first") + RANKS_PER_ROW - 1, max_rank)
    return (
        users.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_ROW)))
        )
        .repartition("user_id", "first")
        .select(
            "user_id", "group", F.explode(F.sequence("first", chunk_end)).alias("place")
        )
    )


def _join_ranked_movies(candidate_ranks: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each candidate rank to the movie at that position in the group's ranking.

    Spark underestimates ``candidate_ranks`` at one row per user and would broadcast it without an
    explicit join hint.
    """
    join_keys = ["group", "place"]
    if can_broadcast(rankings):
        return candidate_ranks.join(F.broadcast(rankings), join_keys)
    hot_keys = HotKeys.above(
        candidate_ranks, join_keys, rows_per_task(candidate_ranks.sparkSession)
    )
    return hot_keys.scatter(candidate_ranks).join(
        hot_keys.replicate(rankings).hint("merge"), hot_keys.salted_keys
    )


def materialize_interactions(ratings: DataFrame) -> DataFrame:
    """Materialize distinct (user, movie) pairs, which the model reads repeatedly."""
    return materialize(ratings.select("user_id", "movie_id").distinct())


@dataclass(frozen=True)
class TasteGroups:
    """Multinomial mixture recommender.

    ``movies`` holds each ``movie_id`` and its ``log_shares``, one log probability per group.
    """

    movies: DataFrame
    groups: int

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        groups: int = NUM_GROUPS,
        iterations: int = ITERATIONS,
        seed: int = 0,
    ) -> "TasteGroups":
        """Fit with hard EM: initialize randomly, then alternate assignment and re-estimation."""
        initial_log_shares = [
            F.xxhash64("movie_id", F.lit(n + 1), F.lit(seed)) / 2.0**63
            for n in range(groups)
        ]
        movies = interactions.select("movie_id").distinct()
        log_shares = F.array(*initial_log_shares)
        counts_schema = schema(
            movie_id=interactions.schema["movie_id"].dataType,
            group=BIGINT,
            picks=BIGINT,
        )
        count_interactions = partial(_count_group_interactions, groups=groups)
        with owner_blocks(
            interactions.dropna(subset="user_id"), "user_id", "movie_id"
        ) as blocks:
            for _ in range(iterations):
                group_counts = blocks.apply(
                    movies, count_interactions, counts_schema, log_shares=log_shares
                )
                movies, log_shares = _aggregate_movie_counts(group_counts, groups)
        return cls(movies.select("movie_id", log_shares.alias("log_shares")), groups)

    def save(self, path: str) -> None:
        publish(self.movies, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteGroups":
        movies = read_table(spark, path)
        first_row = movies.head()
        return cls(movies, len(first_row.log_shares) if first_row else 1)

    def assign(self, interactions: DataFrame) -> DataFrame:
        """Return each user's ``group`` and interaction count (``picks``) for the model's movies."""
        users_schema = schema(
            user_id=interactions.schema["user_id"].dataType, group=BIGINT, picks=BIGINT
        )
        assign_users = partial(_assign_users, groups=self.groups)
        with owner_blocks(interactions, "user_id", "movie_id") as blocks:
            return materialize(blocks.apply(self.movies, assign_users, users_schema))

    def recommend(self, interactions: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top ``k`` unseen movies from their group's ranking.

        These must fall within the first ``picks + k`` ranks, so only those are used as candidates.
        """
        shares = self.movies.select(
            "movie_id", F.posexplode("log_shares").alias("group", "share")
        )
        numbered_df, row_count = add_global_row_number(
            shares, ["group", F.desc("share"), "movie_id"], "position"
        )
        num_movies = max(1, row_count // self.groups)
        rank_in_group = ((F.col("position") - 1) % num_movies + 1).alias("place")
        rankings = numbered_df.select("group", rank_in_group, "movie_id")

        users = self.assign(interactions)
        max_interactions = users.agg(F.max("picks")).head()[0] or 0
        top_rankings = materialize(
            rankings.filter(F.col("place") <= max_interactions + k)
        )
        candidate_ranks = _generate_candidate_ranks(
            users, F.least(F.col("picks") + k, F.lit(num_movies))
        )
        candidates = _join_ranked_movies(candidate_ranks, top_rankings)
        unseen_df = candidates.join(
            interactions.hint("merge"), ["user_id", "movie_id"], "left_anti"
        )
        return top_k_per_group(unseen_df, ["user_id"], ["place"], k).select(
            "user_id", "rank", "movie_id"
        )
