"""Exact statistics for item pairs with many shared owners, computed as a tiled sparse matrix product.

A self-join on owner would shuffle every pair of every owner's items. Instead:

1. Items with too few owners to reach the threshold are pruned.
2. The rest are hashed into blocks with a bounded number of cells. One task multiplies two blocks,
   sees all owners of their pairs, and emits only the pairs that reach the threshold. Cells are
   shuffled in compressed form, with many owners per row. If owners have so few items that most
   cells form no pair in a given tile, the blocks are enlarged to keep the tiles full.
3. Items that exceed the block size go into separate blocks. A tile with such a block is sharded
   by owner if its other block is also large.
4. The few hottest owners, whose cost would be quadratic, are excluded from the product. The
   threshold is lowered by their count, and their cells are added only to the pairs that pass it.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwire.functions import moments
from reelwire.operators.frames import estimate_num_partitions
from reelwire.operators.skew import (
    MAX_SHARDS,
    SHARDS,
    HotKeys,
    lookup_join,
    rows_per_task,
)
from reelwire.operators.tile_parcels import (
    PACKED_TILE_SCHEMA,
    get_route_replica,
    pack_tiles,
    route,
    unpack_tiles,
)
from reelwire.operators.tile_product import COUNTS, PAIRS, multiply_tiles
from reelwire.parallel import run_concurrently
from reelwire.scratch import materialize, materialize_with_metrics

BUSY_OWNER_CELLS = 2_000
SAMPLED_CELLS = 500_000


class Moments:
    """A measure that aggregates the moments of two items' values."""

    schema, min_ratio = PAIRS, None
    of_point, merged = staticmethod(moments.of_point), staticmethod(moments.merged)

    def suffices(self, shared_count: Column) -> Column:
        return F.lit(True)


@dataclass(frozen=True)
class Overlap:
    """A measure that only counts shared owners. Each cell's value is its item's owner count.

    An overlap of ``min_ratio`` requires the smaller count to be at least that fraction of the larger.
    """

    min_ratio: float
    schema = COUNTS

    def of_point(self, x: Column, y: Column) -> list[Column]:
        return [F.lit(1).cast("bigint").alias("n"), (x + y).alias("sizes")]

    def merged(self) -> list[Column]:
        return [F.sum("n").alias("n"), F.max("sizes").alias("sizes")]

    def suffices(self, shared_count: Column) -> Column:
        return (
            shared_count / F.greatest(F.col("sizes") - shared_count, F.lit(1))
            >= self.min_ratio
        )


Measure = Moments | Overlap


def _min_blocks_for_parallelism(spark: SparkSession) -> int:
    return math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism))


def assign_blocks(
    cells: DataFrame,
    min_shared: int,
    tasks: int | None = None,
    most_blocks: float = math.inf,
) -> tuple[DataFrame, int]:
    """Drop items with too few owners, and add each cell's ``block`` and that block's ``shards``.

    Also returns the number of regular blocks, n. Oversized items use blocks n to 2n - 1.
    """
    spark = cells.sparkSession
    cells_per_block = rows_per_task(spark)
    items, metrics = materialize_with_metrics(
        cells.groupBy("item").count().filter(F.col("count") >= min_shared),
        cells=F.sum("count"),
    )
    blocks = max(
        _min_blocks_for_parallelism(spark),
        math.ceil((metrics["cells"] or 0) / cells_per_block),
    )
    blocks = min(blocks, most_blocks)
    is_oversized = F.col("count") > cells_per_block
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)) + F.when(
        is_oversized, blocks
    ).otherwise(0)
    required_shards = F.ceil(
        F.sum("count").over(Window.partitionBy("block")) / cells_per_block
    )
    shards = F.least(required_shards, F.lit(MAX_SHARDS))
    layout = items.withColumn("block", block).select(
        "item", "block", shards.alias("shards")
    )
    return lookup_join(cells, layout, "item", tasks=tasks), blocks


def estimate_min_blocks(cells: DataFrame) -> int:
    """Estimate the minimum block count that keeps an average tile within twice ``rows_per_task``.

    A cell is not sent to tiles where its owner has no other cell to pair it with. The number of
    skipped cells is estimated by sampling whole owners, which affects only the layout. Cells that
    the sample misses are assumed to be shuffled.
    """
    spark = cells.sparkSession
    total_cells = cells.count()
    cells_per_block = rows_per_task(spark)
    min_blocks = _min_blocks_for_parallelism(spark)
    candidates = range(min_blocks, math.ceil(total_cells / cells_per_block))
    if not candidates:
        return min_blocks
    sample_interval = math.ceil(total_cells / SAMPLED_CELLS)
    sampled = cells.filter(F.pmod(F.xxhash64("owner"), F.lit(sample_interval)) == 0)
    owner_sizes = sampled.groupBy("owner").agg(F.count("*").alias("size"))
    histogram = owner_sizes.groupBy("size").count().collect()

    def fits_tile_limit(blocks: int) -> bool:
        unpaired_cells = sum(
            num_owners * size * (1 - 1 / blocks) ** (size - 1)
            for size, num_owners in histogram
        )
        return (
            total_cells - sample_interval * unpaired_cells <= blocks * cells_per_block
        )

    return min_blocks + bisect_left(candidates, True, key=fits_tile_limit)


def tile_rows(
    cells: DataFrame,
    blocks: int,
    busy: HotKeys,
    measure: Measure,
    tasks: int | None = None,
) -> DataFrame:
    """Pack the cells of each tile's two blocks into rows, keeping only owners with a pair in the tile.

    The row count therefore never exceeds the owners' pair count, regardless of the number of blocks.
    Spark only sorts by owner: it can sort by one numeric key in linear time, but not by several.
    """
    tasks = tasks or cells.sparkSession.sparkContext.defaultParallelism
    return (
        busy.copies(cells.dropna(subset="owner"))
        .select("owner", route(blocks).alias("route"), "item", "value")
        .repartition(tasks, "owner", get_route_replica(blocks))
        .sortWithinPartitions("owner")
        .withColumn("draw", F.xxhash64("owner"))
        .mapInArrow(
            partial(pack_tiles, blocks=blocks, min_ratio=measure.min_ratio),
            PACKED_TILE_SCHEMA,
        )
    )


def _compute_tile_products(
    rows: DataFrame, blocks: int, threshold: int, measure: Measure, tasks: int
) -> DataFrame:
    unpack = partial(unpack_tiles, blocks=blocks, threshold=threshold)
    multiply = partial(multiply_tiles, min_ratio=measure.min_ratio)
    return (
        rows.repartition(tasks, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(lambda batches: multiply(unpack(batches)), measure.schema)
    )


def _compute_pair_contributions(
    pairs: DataFrame, cells: DataFrame, measure: Measure
) -> DataFrame:
    """Compute the contribution of each owner in ``cells`` to the given item pairs."""
    x = cells.select("owner", F.col("item").alias("item_x"), F.col("value").alias("x"))
    y = cells.select(
        F.col("owner").alias("owner_y"), F.col("item").alias("item_y"), "value"
    )
    matched = lookup_join(pairs.select("item_x", "item_y"), x, "item_x")
    return (
        lookup_join(matched, y, "item_y", keys_from=pairs)
        .filter(F.col("owner") == F.col("owner_y"))
        .select("item_x", "item_y", *measure.of_point(F.col("x"), F.col("value")))
    )


def _preaggregate_hot_owners(
    cells: DataFrame, busy: HotKeys, hot_owner_threshold: int
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Return regular owners' rows, hot owners' averaged cells, and the owners that remain hot.

    Duplicates are normally averaged during packing, but hot owners' rows are replicated before that.
    """
    hot_owners = F.broadcast(busy.table.select("owner"))
    grouped = cells.join(hot_owners, "owner", "semi").groupBy(
        "owner", "item", "block", "shards"
    )
    averaged = materialize(grouped.agg(F.avg("value").alias("value")))
    owner_sizes = averaged.groupBy("owner").count()
    still_hot = HotKeys.by_load(
        owner_sizes, ["owner"], F.col("count") / hot_owner_threshold
    )
    return (
        cells.join(hot_owners, "owner", "anti").select(averaged.columns),
        averaged,
        still_hot,
    )


def _aggregate_pairs(
    cells: DataFrame, min_shared: int, hot_owner_threshold: int, measure: Measure
) -> DataFrame:
    find_hot_owners = partial(HotKeys.above, cells, ["owner"], hot_owner_threshold)
    tasks = estimate_num_partitions(cells)
    build_blocks = partial(
        assign_blocks, cells, min_shared, tasks, estimate_min_blocks(cells)
    )
    hot_owners, (blocked, blocks) = run_concurrently(
        cells.sparkSession, [find_hot_owners, build_blocks]
    )

    def merge_and_prune(partials: DataFrame, num_deferred_owners: int) -> DataFrame:
        max_shared = F.col("n") + num_deferred_owners
        pairs = partials.groupBy("item_x", "item_y").agg(*measure.merged())
        return pairs.filter((max_shared >= min_shared) & measure.suffices(max_shared))

    def compute_pairs(
        input_cells: DataFrame, replicated_owners: HotKeys, num_deferred_owners: int
    ) -> DataFrame:
        rows = tile_rows(input_cells, blocks, replicated_owners, measure, tasks)
        products = _compute_tile_products(
            rows, blocks, min_shared - num_deferred_owners, measure, tasks
        )
        return merge_and_prune(products, num_deferred_owners)

    if not hot_owners:
        return compute_pairs(blocked, hot_owners, 0)
    regular, averaged, hot_owners = _preaggregate_hot_owners(
        blocked, hot_owners, hot_owner_threshold
    )
    if not hot_owners:
        return compute_pairs(regular.union(averaged), hot_owners, 0)
    deferred_owners = (
        hot_owners.table.orderBy(F.desc(SHARDS), "owner")
        .limit(min_shared // 2)
        .collect()
    )
    is_deferred = F.col("owner").isin([row.owner for row in deferred_owners])
    remaining_cells = regular.union(averaged.filter(~is_deferred))
    candidates = materialize(
        compute_pairs(remaining_cells, hot_owners, len(deferred_owners))
    )
    contributions = _compute_pair_contributions(
        candidates, averaged.filter(is_deferred), measure
    )
    return merge_and_prune(candidates.unionByName(contributions), 0)


def compute_pair_moments(
    cells: DataFrame, min_shared: int, hot_owner_threshold: int = BUSY_OWNER_CELLS
) -> DataFrame:
    """Return one ``PAIRS`` row per unordered item pair with at least ``min_shared`` shared owners.

    ``cells`` is a materialized table of ``owner`` and ``item``, both 64-bit ids, and a ``value``.
    Rows with the same owner and item are averaged into one cell. Moments are computed from the two
    items' values over their shared owners.
    """
    return _aggregate_pairs(cells, min_shared, hot_owner_threshold, Moments())


def find_overlapping_pairs(
    cells: DataFrame,
    min_owners: int,
    min_overlap: float,
    hot_owner_threshold: int = BUSY_OWNER_CELLS,
) -> DataFrame:
    """Return ``(item_x, item_y, n, overlap)`` for pairs with Jaccard owner overlap >= ``min_overlap``.

    Both items need at least ``min_owners`` owners. The two thresholds imply a minimum number of
    shared owners, which allows lossless pruning. ``cells`` does not need a ``value`` column.
    """
    item_sizes = cells.groupBy("item").agg(F.count("*").cast("double").alias("value"))
    item_sizes = materialize(item_sizes.filter(F.col("value") >= min_owners))
    cells_with_size = materialize(
        lookup_join(cells.select("owner", "item"), item_sizes, "item")
    )
    min_shared = max(1, math.floor(2 * min_owners * min_overlap / (1 + min_overlap)))
    pairs = _aggregate_pairs(
        cells_with_size, min_shared, hot_owner_threshold, Overlap(min_overlap)
    )
    return pairs.withColumn("overlap", F.col("n") / (F.col("sizes") - F.col("n"))).drop(
        "sizes"
    )
