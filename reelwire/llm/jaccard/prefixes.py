"""Prefix filtering: group shingle sets by prefix and assign the groups to cells for comparison.

With shingles in a global order, rarest first, any two similar sets share a shingle within their
first few elements, called their prefixes. Sets with the same size and prefix form a group, which is
stored once in the prefix index (Bouros, Ge and Mamoulis, 2012).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwire.llm.common.frames import join_lookup
from reelwire.llm.jaccard.shingles import Similarity
from reelwire.operators.skew import lookup_join
from reelwire.scratch import materialize

ROW_KEY = ["doc_id", "text_hash"]


def select_candidate_sets(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, size, text)`` per distinct set, pruning sets that provably have no match.

    A set does not need ordering if its whole prefix would consist of shingles unique to it.
    Counting a fixed subset of shingles across the corpus proves this for most sets, at a fraction
    of the shuffle cost. Sets with too few unique shingles in that subset remain candidates.
    """
    unshared_counts = (
        docs.select(similarity.probes("text").alias("set"))
        .select("set.mark", F.explode_outer("set.probes").alias("probe"))
        .groupBy("probe")
        .agg(F.min("mark").alias("mark"), F.max("mark").alias("other"))
        .filter(F.col("mark") == F.col("other"))
        .groupBy("mark")
        .agg(F.count("probe").alias("unshared"))
    )
    max_overlap = F.col("size") - F.coalesce("unshared", F.lit(0))
    candidates = (
        sets.join(unshared_counts, "mark", "left")
        .filter(max_overlap >= similarity.least_overlap(F.col("size")))
        .select(*ROW_KEY, "node", "size")
    )
    texts = join_lookup(docs, candidates, ROW_KEY, "inner").select(
        "node", "size", "text"
    )
    return materialize(texts.dropDuplicates(["node"]))


def _shared_prefix(similarity: Similarity) -> Column:
    """Return the prefix excluding shingles unique to the set, which sort first and cannot match."""
    length = F.size("shared") - similarity.least_overlap(F.col("size")) + 1
    return F.slice("shared", 1, length.cast("int"))


def build_ordered_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(node, size, shared, group)`` for sets with enough shared shingles to match.

    ``shared`` holds the sorted global ranks of the shingles that also occur in other sets. Shingles
    are ranked by ``floor(log2(n))``, where ``n`` is the exact number of sets containing them.
    """
    node_shingles = texts.select(
        "node", F.explode(similarity.shingles("text")).alias("shingle")
    )
    rank = F.shiftleft(F.floor(F.log2("count")), 57) + F.monotonically_increasing_id()
    shingle_counts = node_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    ranks = materialize(shingle_counts.select("shingle", rank.alias("rank")))
    return materialize(
        lookup_join(node_shingles, ranks, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("rank")).alias("shared"))
        .join(texts.select("node", "size"), "node")
        .filter(F.size("shared") >= similarity.least_overlap(F.col("size")))
        .withColumn("group", F.xxhash64("size", _shared_prefix(similarity)))
    )


def _build_prefix_index(ordered_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    ``reach`` is the maximum size of another set that can still meet the similarity threshold if
    this is the first shingle the two have in common.
    """
    max_overlap = (
        F.col("length") - F.col("place") + similarity.least_overlap(F.col("size")) - 1
    )
    max_match_size = F.floor(
        max_overlap * (100 + similarity.percent) / similarity.percent
    ) - F.col("size")
    return (
        ordered_sets.select("group", "size", _shared_prefix(similarity).alias("prefix"))
        .distinct()
        .withColumn("length", F.size("prefix"))
        .select(
            "group", "size", "length", F.posexplode("prefix").alias("place", "shingle")
        )
        .select("group", "size", "shingle", max_match_size.alias("reach"))
    )


def cells(ordered_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(cell, node, size)`` such that any two similar sets share at least one cell.

    A cell is a union of whole posting lists. Lists with largely the same groups are merged, so a
    set is shuffled to one or two cells rather than once per prefix shingle, and candidate pairs are
    never enumerated.
    """
    postings = materialize(_build_prefix_index(ordered_sets, similarity))
    can_be_smaller_set = F.col("reach") >= F.col("size")
    shingle_stats = postings.groupBy("shingle").agg(
        F.min(F.when(can_be_smaller_set, F.col("size"))).alias("smallest"),
        F.max("reach").alias("farthest"),
        F.min(F.when(can_be_smaller_set, F.col("group"))).alias("leader"),
    )
    candidates = materialize(
        lookup_join(
            postings,
            shingle_stats.filter(F.col("leader").isNotNull()),
            "shingle",
            measure=True,
        )
        .filter(
            (F.col("reach") >= F.col("smallest")) & (F.col("size") <= F.col("farthest"))
        )
        .select(
            "group",
            "shingle",
            F.min("leader").over(Window.partitionBy("group")).alias("home"),
        )
    )
    shingle_cells = candidates.groupBy("shingle").agg(F.min("home").alias("cell"))
    group_cells = (
        lookup_join(candidates, shingle_cells, "shingle", measure=True)
        .select("group", "cell")
        .distinct()
    )
    members = lookup_join(
        ordered_sets.select("group", "node", "size"), group_cells, "group", measure=True
    )
    return materialize(members.select("cell", "node", "size"))
