"""All-pairs title similarity, clustering and item-based recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.functions import moments
from reelwire.operators.co_occurrence import (
    find_overlapping_pairs,
    compute_pair_moments,
)
from reelwire.operators.components import connected_components
from reelwire.operators.frames import can_broadcast, estimate_num_partitions
from reelwire.operators.ranking import add_global_row_number, top_k_per_group
from reelwire.operators.skew import HotKeys, lookup_join
from reelwire.ratings.matrix import LIKED, RatingMatrix
from reelwire.ratings.similarity import (
    MIN_CO_OCCURRENCE,
    NUM_NEIGHBOURS,
    SIMILARITY_COLUMNS,
    similarity_sort_order,
)
from reelwire.ratings.totals import MIN_RATINGS
from reelwire.scratch import materialize

HIGH_SIMILARITY_THRESHOLD = 0.95
CLUSTER_SIMILARITY_THRESHOLD = 0.5
JACCARD_THRESHOLD = 0.2
# Approximate fan-out per matrix cell after exploding the candidates of liked titles.
ROWS_PER_CELL = 4


def _compute_title_pairs(ratings: DataFrame, min_co_occurrence: int) -> DataFrame:
    """Score each unordered pair ``(id_a, id_b)`` with enough shared raters. Scores may be null.

    ``ratings`` is a materialized table of the matrix's cells or entries. The matrix product also
    averages entries, so jobs that do not otherwise need the cells avoid a shuffle of all ratings.
    """
    entries = ratings.select("user_id", "title_id", "rating").toDF(
        "owner", "item", "value"
    )
    pair_moments = compute_pair_moments(entries, min_co_occurrence)
    pairs = pair_moments.select("item_x", "item_y", moments.pearson(), "n")
    return pairs.toDF("id_a", "id_b", "score", "co_occurrence")


def _find_similar_pairs(
    ratings: DataFrame, min_co_occurrence: int, min_score: float
) -> DataFrame:
    pairs = _compute_title_pairs(ratings, min_co_occurrence)
    return materialize(pairs.filter(F.col("score") >= min_score))


def _join_pair_side(
    pairs: DataFrame, side: str, titles: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Join ``titles`` to one side of each pair, suffixing its columns with ``side``."""
    renamed = titles.withColumnRenamed("title_id", "id")
    renamed = renamed.toDF(*[f"{name}_{side}" for name in renamed.columns])
    return lookup_join(pairs, renamed, f"id_{side}", keys_from=keys_from)


def _join_both_sides(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    return _join_pair_side(
        _join_pair_side(pairs, "a", titles, pairs), "b", titles, pairs
    )


def _canonicalize_pairs(pairs: DataFrame, *measures: str) -> DataFrame:
    first = F.least("title_a", "title_b")
    second = F.greatest("title_a", "title_b")
    return pairs.select(first.alias("title_a"), second.alias("title_b"), *measures)


def _find_top_k_neighbours(
    ratings: DataFrame, min_co_occurrence: int, k: int, titles: DataFrame
) -> DataFrame:
    """Return the ``k`` most similar titles per ``target_id``, joined with ``titles``."""
    pairs = _find_similar_pairs(ratings, min_co_occurrence, -1.0)
    directions = [
        F.struct(
            F.col(target_col).alias("target_id"), F.col(title_col).alias("title_id")
        )
        for target_col, title_col in (("id_a", "id_b"), ("id_b", "id_a"))
    ]
    directed_pairs = pairs.select(
        F.inline(F.array(*directions)), "score", "co_occurrence"
    )
    with_titles = lookup_join(directed_pairs, titles, "title_id")
    return top_k_per_group(with_titles, ["target_id"], similarity_sort_order(), k)


def similar_movies_all(
    matrix: RatingMatrix,
    min_co_occurrence: int = MIN_CO_OCCURRENCE,
    k: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Return the ``k`` most correlated titles for every title."""
    titles = matrix.titles.select(
        "title_id", "title", F.col("rating_count").alias("strength")
    )
    targets = matrix.titles.select("title_id", "title").toDF("target_id", "target")
    ratings = materialize(matrix.entries(min_co_occurrence))
    neighbours = _find_top_k_neighbours(ratings, min_co_occurrence, k, titles).join(
        targets, "target_id"
    )
    return neighbours.select("target", "rank", *SIMILARITY_COLUMNS)


def find_highly_similar_pairs(
    matrix: RatingMatrix,
    min_score: float = HIGH_SIMILARITY_THRESHOLD,
    min_co_occurrence: int = MIN_CO_OCCURRENCE,
) -> DataFrame:
    """Return all title pairs that meet both the score and co-occurrence thresholds."""
    ratings = materialize(matrix.entries(min_co_occurrence))
    pairs = _find_similar_pairs(ratings, min_co_occurrence, min_score)
    with_titles = _join_both_sides(pairs, matrix.titles.select("title_id", "title"))
    return _canonicalize_pairs(with_titles, "score", "co_occurrence")


def find_overlapping_audiences(
    matrix: RatingMatrix,
    min_overlap: float = JACCARD_THRESHOLD,
    min_raters: int = MIN_RATINGS,
) -> DataFrame:
    """Return title pairs whose rater sets have a Jaccard similarity of at least ``min_overlap``.

    Only titles with at least ``min_raters`` raters are compared.
    """
    entries = matrix.cells.select("user_id", "title_id").toDF("owner", "item")
    pairs = find_overlapping_pairs(entries, min_raters, min_overlap)
    pairs = materialize(pairs.toDF("id_a", "id_b", "co_occurrence", "overlap"))
    with_titles = _join_both_sides(pairs, matrix.titles.select("title_id", "title"))
    return _canonicalize_pairs(with_titles, "co_occurrence", "overlap")


def cluster_titles(
    matrix: RatingMatrix,
    min_score: float = CLUSTER_SIMILARITY_THRESHOLD,
    min_co_occurrence: int = MIN_CO_OCCURRENCE,
) -> DataFrame:
    """Find the similarity graph's connected components, labelling each with its minimum title."""
    ratings = materialize(matrix.entries(min_co_occurrence))
    edges = _find_similar_pairs(ratings, min_co_occurrence, min_score)
    endpoints = edges.select(F.explode(F.array("id_a", "id_b")).alias("title_id"))
    members = materialize(
        connected_components(edges, "id_a", "id_b")
        .withColumnRenamed("node", "title_id")
        .join(
            endpoints.groupBy("title_id").agg(F.count("*").alias("link_count")),
            "title_id",
        )
        .join(matrix.titles.select("title_id", "title"), "title_id")
    )
    clusters = members.groupBy("component").agg(
        F.min("title").alias("cluster_title"), F.count("*").alias("cluster_size")
    )
    with_clusters = lookup_join(members, clusters, "component")
    return with_clusters.select("title", "cluster_title", "cluster_size", "link_count")


def _get_candidates_by_user(cells: DataFrame, candidate_lists: DataFrame) -> DataFrame:
    """Repartition cells by user and attach candidates (``proposals``) to the liked ones."""
    num_partitions = estimate_num_partitions(cells)
    hot_users = HotKeys.find(cells, ["user_id"])

    def join_candidates(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, candidate_lists, "rated_id", "left", tasks=num_partitions
        )
        return joined.withColumn(
            "proposals", F.when(F.col("liked"), F.col("proposals"))
        )

    if can_broadcast(candidate_lists):
        return join_candidates(hot_users.deal(cells, ROWS_PER_CELL * num_partitions))
    return hot_users.deal(join_candidates(cells), ROWS_PER_CELL * num_partitions)


def recommend_from_similar(
    matrix: RatingMatrix,
    min_co_occurrence: int = MIN_CO_OCCURRENCE,
    k: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Recommend ``k`` unrated titles per user from the nearest neighbours of titles they like.

    Candidates outnumber ratings, so they carry only numeric fields, packed into one array per liked
    title, and are exploded in the task that ranks them. The aggregation that sums their scores also
    flags already-rated titles: the user's own cells are included as rows with a null score.
    """
    titles, _ = add_global_row_number(
        matrix.titles.select("title_id", "title"), ["title"], "title_pos"
    )
    neighbours = _find_top_k_neighbours(
        matrix.cells, min_co_occurrence, NUM_NEIGHBOURS, titles
    )
    positive_pairs = neighbours.filter(F.col("score") > 0)
    positive_pairs = materialize(
        positive_pairs.select("target_id", "title_id", "title_pos", "title", "score")
    )
    title_lookup = materialize(positive_pairs.select("title_id", "title").distinct())
    candidate_lists = positive_pairs.groupBy(F.col("target_id").alias("rated_id")).agg(
        F.collect_list(F.struct("title_id", "title_pos", "score")).alias("proposals")
    )
    is_liked = ((F.col("rating") >= LIKED) & F.col("user_id").isNotNull()).alias(
        "liked"
    )
    cells = matrix.cells.select(
        "user_id", F.col("title_id").alias("rated_id"), is_liked
    )
    rated_marker = F.struct(
        F.col("rated_id").alias("title_id"),
        F.lit(None).cast("bigint").alias("title_pos"),
        F.lit(None).cast("double").alias("score"),
    )
    entries = F.coalesce(
        F.concat(F.array(rated_marker), "proposals"), F.array(rated_marker)
    )
    candidates = (
        _get_candidates_by_user(cells, materialize(candidate_lists))
        .select("user_id", F.inline(entries))
        .groupBy("user_id", "title_id")
        .agg(
            F.round(F.sum("score"), moments.SCORE_DIGITS).alias("weight"),
            F.count("score").alias("liked_count"),
            F.max("title_pos").alias("title_pos"),
            F.bool_or(F.col("score").isNull()).alias("is_rated"),
        )
        .filter(~F.col("is_rated"))
    )
    ranked = top_k_per_group(
        candidates, ["user_id"], [F.desc("weight"), "title_pos"], k
    )
    with_titles = lookup_join(
        ranked.drop("title_pos"), title_lookup, "title_id", costly_facts=True
    )
    return with_titles.select("user_id", "rank", "title", "weight", "liked_count")
