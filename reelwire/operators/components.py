"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.operators.skew import lookup_join
from reelwire.scratch import materialize, materialize_with_count


def _distinct_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    return edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()


def _assign_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a parent: the lowest-ranked among itself and its neighbours.

    Even iterations rank by node value, which collapses a star centred on its lowest node at once.
    Odd iterations rank by a reseeded hash, which shrinks any graph, including long chains, by a
    constant factor.
    """

    def rank_node(node_col: str) -> Column:
        rank = (
            F.xxhash64(node_col, F.lit(iteration)) if iteration % 2 else F.col(node_col)
        )
        return F.struct(rank.alias("draw"), F.col(node_col).alias("node"))

    min_endpoint = F.least(rank_node("a"), rank_node("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("winner")
        )
        .groupBy("node")
        .agg(F.min_by("winner.node", "winner.draw").alias("parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    with_parents = lookup_join(edges, parents.toDF("a", "parent_a"), "a")
    with_parents = lookup_join(
        with_parents, parents.toDF("b", "parent_b"), "b", keys_from=edges
    )
    return _distinct_edges(with_parents, "parent_a", "parent_b")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node, using a member node as component id.

    Each iteration merges nodes into a neighbour and drops the resulting self-loops, so finished
    components are not processed again. Terminates when no edges remain, after O(log n) iterations.
    """
    edges, edge_count = materialize_with_count(_distinct_edges(edges, src, dst))
    parent_maps: list[DataFrame] = []
    while edge_count:
        parent_maps.append(materialize(_assign_parents(edges, len(parent_maps))))
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, parent_maps[-1])
        )

    labels = parent_maps.pop() if parent_maps else edges
    for parents in reversed(parent_maps):
        resolved = lookup_join(parents, labels.toDF("parent", "root"), "parent", "left")
        labels = resolved.select("node", F.coalesce("root", "parent"))
    return labels.toDF("node", "component")
