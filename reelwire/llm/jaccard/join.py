"""Similar document pairs, their connected components, and near-duplicate removal.

Documents with identical shingle sets are first collapsed into one node, so duplicates add no work
downstream. Each cell of nodes is split into size-limited blocks, and each task compares two blocks.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelwire.llm.common.frames import join_lookup
from reelwire.llm.jaccard import prefixes
from reelwire.llm.jaccard.shingles import Similarity
from reelwire.llm.jaccard.tile import Tile
from reelwire.operators.components import connected_components
from reelwire.operators.skew import lookup_join
from reelwire.scratch import materialize, materialize_with_count

BLOCK_SHINGLES = 1 << 20
# Fixed overhead added to each set's shingle count, which caps the number of sets in a block.
SET_WEIGHT = 512


def _block_count(condition: Column, block_shingles: int) -> Column:
    weight = F.when(condition, F.col("size") + SET_WEIGHT).otherwise(0)
    return F.least(F.ceil(F.sum(weight) / block_shingles), F.count_if(condition))


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard self-join of ``(doc_id, text)``, backed by materialized intermediate tables.

    Rows with a null id are excluded. Duplicate rows and rows sharing an id each get a result.
    """

    similarity: Similarity
    block_shingles: int
    rows: DataFrame
    sets: DataFrame
    ordered: DataFrame
    cells: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_shingles: int = BLOCK_SHINGLES,
    ) -> "JaccardJoin":
        docs = docs.select("doc_id", "text").dropna(subset=["doc_id"])
        docs = docs.withColumn("text_hash", F.xxhash64("text"))
        summaries = docs.select(
            *prefixes.ROW_KEY, similarity.summary("text").alias("set")
        )
        rows = materialize(summaries.select(*prefixes.ROW_KEY, "set.*"))
        sets = materialize(
            rows.filter(F.col("size") > 0)
            .groupBy("mark", "check", "size")
            .agg(F.min(F.struct(*prefixes.ROW_KEY)).alias("first"))
            .select("mark", "check", "size", "first.*")
            .withColumn("node", F.monotonically_increasing_id())
        )
        ordered_sets = prefixes.build_ordered_sets(
            prefixes.select_candidate_sets(docs, sets, similarity), similarity
        )
        cells = prefixes.cells(ordered_sets, similarity)
        return cls(similarity, block_shingles, rows, sets, ordered_sets, cells)

    def _tiles(
        self, members: DataFrame, is_resolved: Column, neighbours_only: bool
    ) -> GroupedData:
        """Group cell members by block pair. Resolved members are not compared with each other."""
        block_counts = members.groupBy("cell").agg(
            _block_count(~is_resolved, self.block_shingles).alias("open"),
            _block_count(is_resolved, self.block_shingles).alias("closed"),
            F.count("*").alias("members"),
        )
        node_hash = F.xxhash64("node")
        block = F.col("block")
        other_block = F.col("other")
        assigned_block = F.when(
            is_resolved, F.col("open") + F.pmod(node_hash, "closed")
        ).otherwise(F.pmod(node_hash, "open"))
        first = F.lit(0)
        last = F.col("open") + F.when(is_resolved, 0).otherwise(F.col("closed")) - 1
        if neighbours_only:
            first = F.greatest(first, block - 1)
            last = F.least(last, block + 1)
        return (
            lookup_join(
                members, block_counts.filter("open > 0 AND members > 1"), "cell"
            )
            .join(self.ordered.select("node", "shared"), "node")
            .withColumn("block", assigned_block)
            .withColumn("other", F.explode(F.sequence(first, last)))
            .withColumns(
                {
                    "low": F.least(block, other_block),
                    "high": F.greatest(block, other_block),
                }
            )
            .select("cell", "low", "high", "block", "node", "size", "shared")
            .groupBy("cell", "low", "high")
        )

    def _connections(
        self, members: DataFrame, is_resolved: Column, neighbours_only: bool
    ) -> DataFrame:
        threshold_percent = self.similarity.percent

        def find_edges(rows: pa.Table) -> pa.Table:
            return Tile(rows, threshold_percent).connections()

        tiles = self._tiles(members, is_resolved, neighbours_only)
        return tiles.applyInArrow(find_edges, "a long, b long")

    def _node_components(self) -> DataFrame:
        """Return ``(node, component)`` for nodes with at least one edge.

        Each block is first compared with itself and its two neighbours, which connects a cluster
        of near-duplicates in linear time. In cells with more than two blocks, members still outside
        the cell's largest component are then compared with all other members.
        """
        edges = self._connections(self.cells, F.lit(False), neighbours_only=True)
        components = connected_components(edges, "a", "b")
        n_blocks = _block_count(F.lit(True), self.block_shingles).alias("blocks")
        large_cells, n_large_cells = materialize_with_count(
            self.cells.groupBy("cell").agg(n_blocks).filter("blocks > 2").select("cell")
        )
        if not n_large_cells:
            return components

        members = lookup_join(self.cells, large_cells, "cell").join(
            components, "node", "left"
        )
        members = materialize(members)
        component_sizes = members.dropna().groupBy("cell", "component").count()
        largest = component_sizes.groupBy("cell").agg(
            F.max_by("component", "count").alias("largest")
        )
        members = materialize(lookup_join(members, largest, "cell", "left"))
        is_resolved = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
        edges = self._connections(members, is_resolved, neighbours_only=False)
        return connected_components(edges.union(components), "a", "b")

    def _per_document(self, set_values: DataFrame, value_col: str) -> DataFrame:
        """Join per-set values back to the documents, falling back to ``doc_id`` for empty sets."""
        keys = ["mark", "check"]
        return lookup_join(
            self.rows, set_values.select(*keys, value_col), keys, "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce(value_col, "doc_id").alias(value_col),
        )

    def membership(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, representative)`` for each document.

        The representative is the smallest id with the same non-empty shingle set.
        """
        representatives = self.sets.withColumnRenamed("doc_id", "representative")
        return self._per_document(representatives, "representative")

    def links(self) -> DataFrame:
        """Return ``(doc_id, other_id, n_common, jaccard)`` once per similar representative pair."""
        threshold_percent = self.similarity.percent

        def find_similar_pairs(rows: pa.Table) -> pa.Table:
            return Tile(rows, threshold_percent).links()

        tiles = self._tiles(self.cells, F.lit(False), neighbours_only=False)
        edges = tiles.applyInArrow(find_similar_pairs, "a long, b long, n_common long")
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        pairs = enriched = materialize(edges.select(*endpoints, "n_common").distinct())
        for side in "ab":
            lookup = self.sets.select("node", "doc_id", "size").toDF(
                side, f"id_{side}", f"size_{side}"
            )
            enriched = lookup_join(enriched, lookup, side, keys_from=pairs)
        return enriched.select(
            F.least("id_a", "id_b").alias("doc_id"),
            F.greatest("id_a", "id_b").alias("other_id"),
            "n_common",
            F.expr("n_common / (size_a + size_b - n_common)").alias("jaccard"),
        )

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for each document.

        The component id is the smallest document id in the connected component.
        """
        labelled = self.sets.join(self._node_components(), "node", "left")
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        component_ids = labelled.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        return self._per_document(
            lookup_join(labelled, component_ids, "component"), "component_id"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of similar documents.

    Rows with a null id and documents without words are retained. An id is retained if it is the
    smallest in any component, and its rows are deduplicated by text. Retained rows are unchanged.
    """
    components = JaccardJoin.of(docs, similarity).components()
    is_retained = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")
    id_stats = components.groupBy("doc_id").agg(is_retained, F.count("*").alias("rows"))
    affected_ids = materialize(id_stats.filter("NOT stays OR rows > 1"))
    unaffected_docs = join_lookup(
        docs, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    if affected_ids.filter("stays").isEmpty():
        return unaffected_docs
    duplicate_id_docs = join_lookup(
        docs, affected_ids.filter("stays").select("doc_id"), ["doc_id"], "left_semi"
    )
    return unaffected_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))
