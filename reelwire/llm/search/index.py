"""Distributed top-k vector search over size-bounded shards, with one KD-tree per shard.

Each query first searches a single shard. Its k-th best score there becomes a lower bound for the
remaining shards, which prunes bounding boxes early and keeps lower-scoring points out of the
shuffle. Query blocks are cogrouped with shards, so neither dataset has to fit in one task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelwire.llm.search.kd_tree import InnerProduct, KdTree, Metric, tree_order
from reelwire.operators.ranking import keep_first, top_k_per_group
from reelwire.scratch import materialize, materialize_with_metrics

SHARD_VALUES = 1 << 20
SHARD_VECTORS = 1 << 15
LEAF_SIZE = 128
BLOCK_QUERIES = 8192


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return valid ``(id, vector)`` rows, deduplicated by id, with long or double components."""
    is_integral = isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
    vector = F.col("embedding").cast("array<long>" if is_integral else "array<double>")
    is_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    valid_df = (
        df.where(is_finite)
        .select(F.col("vec_id").cast("long"), vector)
        .toDF("id", "vector")
    )
    return keep_first(valid_df.dropna(), ["id"], ["vector"])


def _hash_bucket(count: int, *cols: str | Column) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(count)).cast("int")


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padded to a common width."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = []
    for vectors, row_lengths in zip(list_arrays, lengths):
        values = vectors.flatten().to_numpy()
        matrices.append(np.zeros((len(vectors), width), values.dtype))
        matrices[-1][np.arange(width) < row_lengths[:, None]] = values
    return matrices


def _choose_precision(points: np.ndarray, queries: np.ndarray) -> tuple[type, float]:
    """Return a float dtype that keeps integer scores exact, and a rounding error bound."""
    max_abs = np.abs(points.astype(float)).max(axis=0) + np.abs(
        queries.astype(float)
    ).max(axis=0)
    score_bound = np.square(max_abs).sum()
    if points.dtype.kind == queries.dtype.kind == "i":
        return np.float64 if score_bound < 2.0**53 else np.longdouble, 0.0
    return np.float64, score_bound * len(max_abs) * np.finfo(float).eps


@dataclass(frozen=True)
class KdIndex:
    """A sharded KD-tree index.

    ``trees`` is a materialized ``(shard, slot, id, vector)`` table; ``slot`` is the tree order.

    Indexed vectors and queries both use the columns ``vec_id`` and ``embedding``. Rows with a null
    id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep the
    smallest vector. Shorter vectors are zero-padded.
    """

    trees: DataFrame
    shards: int
    leaf_size: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_values: int = SHARD_VALUES,
        leaf_size: int = LEAF_SIZE,
    ) -> "KdIndex":
        """Index the vectors, hashed by id into shards of about ``shard_values`` components."""
        if leaf_size < 2:
            raise ValueError("a leaf must take at least two vectors")
        vectors_df, stats = materialize_with_metrics(
            _prepare_vectors(vectors), count=F.count("*"), width=F.max(F.size("vector"))
        )
        vectors_per_shard = min(SHARD_VECTORS, shard_values / (stats["width"] or 1))
        num_shards = max(1, math.ceil(stats["count"] / max(1, vectors_per_shard)))

        def build_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("id")
            order = tree_order(
                _to_padded_matrices(shard["vector"])[0].astype(float), leaf_size
            )
            return shard.take(order).append_column(
                "slot", pa.array(np.arange(len(order)))
            )

        df = vectors_df.withColumn("shard", _hash_bucket(num_shards, "id"))
        trees_df = df.groupBy("shard").applyInArrow(
            build_tree, f"{df.schema.toDDL()}, slot long"
        )
        return cls(materialize(trees_df), num_shards, leaf_size)

    def search(
        self,
        queries: DataFrame,
        k: int,
        metric: Metric = InnerProduct,
        skip_own_id: bool = True,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query as ``(query_id, rank, vec_id, score)``.

        Ties go to the smaller ``vec_id``. Scores are exact longs if all components are integers,
        and doubles otherwise.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries_df, stats = materialize_with_metrics(
            _prepare_vectors(queries), count=F.count("*")
        )
        blocks = max(1, math.ceil(stats["count"] / block_queries))
        initial_shard = _hash_bucket(self.shards, "id")

        def run_probes(probes_df: DataFrame, blocks: int) -> DataFrame:
            return self._search_shards(probes_df, blocks, k, metric, skip_own_id)

        initial_df = queries_df.select(
            "*", initial_shard.alias("shard"), F.lit(None).cast("long").alias("floor")
        )
        matches_df = run_probes(initial_df, math.ceil(blocks / self.shards))
        if self.shards > 1:
            matches_df = materialize(matches_df)
            kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
            min_scores_df = matches_df.groupBy(F.col("query_id").alias("id")).agg(
                kth_score
            )
            other_shards = F.array_remove(
                F.sequence(F.lit(0), F.lit(self.shards - 1)), initial_shard
            )
            remaining_df = queries_df.join(min_scores_df, "id", "left").withColumn(
                "shard", F.explode(other_shards)
            )
            matches_df = matches_df.union(run_probes(remaining_df, blocks))
        ranked_df = top_k_per_group(
            matches_df, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _search_shards(
        self,
        probes_df: DataFrame,
        blocks: int,
        k: int,
        metric: Metric,
        skip_own_id: bool,
    ) -> DataFrame:
        """Return the top matches for each ``(id, vector, shard, floor)`` probe within its shard."""
        types = {
            df.schema["vector"].dataType.elementType for df in (probes_df, self.trees)
        }
        is_integral = all(isinstance(t, IntegralType) for t in types)
        leaf_size = self.leaf_size
        score_type = pa.int64() if is_integral else pa.float64()
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        )

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return schema.empty_table()
            shard = shard.sort_by("slot")
            ids = block["id"].to_numpy()
            points, queries = _to_padded_matrices(shard["vector"], block["vector"])
            dtype, tolerance = _choose_precision(points, queries)
            min_scores = block["floor"].fill_null(0).to_numpy().astype(dtype)
            min_scores[block["floor"].is_null().to_numpy()] = -np.inf
            top_k = KdTree(
                shard["id"].to_numpy(), points.astype(dtype), leaf_size
            ).search(
                queries.astype(dtype),
                k,
                metric,
                min_scores,
                ids if skip_own_id else None,
                tolerance,
            )
            rows, cols = np.nonzero(top_k.scores > -np.inf)
            scores = top_k.scores[rows, cols]
            if is_integral and np.any(np.abs(scores) >= 2.0**63):
                raise OverflowError(
                    "a score does not fit in a long; search with double vectors"
                )
            scores = scores.astype(score_type.to_pandas_dtype())
            return pa.table([ids[rows], top_k.ids[rows, cols], scores], schema)

        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        tree_groups = self.trees.withColumn("block", all_blocks).groupBy(
            "shard", "block"
        )
        query_groups = probes_df.withColumn(
            "block", _hash_bucket(blocks, "id", "shard")
        ).groupBy("shard", "block")
        output_ddl = (
            f"query_id long, vec_id long, score {'long' if is_integral else 'double'}"
        )
        return tree_groups.cogroup(query_groups).applyInArrow(search_block, output_ddl)
