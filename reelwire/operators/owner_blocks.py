"""A sparse matrix partitioned into blocks by owner, for iterative jobs.

A join would shuffle an item's values once per cell. This layout shuffles them once per block that
contains the item, and does not reshuffle the cells.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwire.operators.adjacency import edges_by
from reelwire.operators.skew import rows_per_task
from reelwire.scratch import materialize


@dataclass(frozen=True)
class Block:
    """One block's data. ``owner_at``/``item_at`` index ``owners``/``items`` for each cell."""

    cells: pa.Table
    owners: pa.Array
    items: pa.Table
    owner_at: np.ndarray
    item_at: np.ndarray


@dataclass(frozen=True)
class OwnerBlocks:
    owner: str
    item: str
    cells: DataFrame
    with_routes: Callable[[DataFrame], DataFrame]

    def apply(
        self,
        items: DataFrame,
        func: Callable[[Block], list],
        output_schema: StructType,
        **derived: Column,
    ) -> DataFrame:
        """Apply ``func`` to each block and its rows of ``items``, producing ``output_schema``.

        Cells with no matching item are dropped. ``derived`` columns replace the item values after
        the shuffle, so that wide values can be shuffled in a compact form.
        """
        owner = self.owner
        item = self.item
        arrow_schema = to_arrow_schema(output_schema)

        def process_block(cells: pa.Table, values: pa.Table) -> pa.Table:
            if not len(values):
                return arrow_schema.empty_table()
            item_idx = pc.index_in(
                cells["_item"], value_set=values[item].combine_chunks()
            )
            if item_idx.null_count:
                cells = cells.filter(item_idx.is_valid())
                item_idx = item_idx.drop_null()
            owners = (
                cells[owner].combine_chunks().dictionary_encode(null_encoding="encode")
            )
            indices = owners.indices.to_numpy(), item_idx.to_numpy()
            return pa.table(
                func(Block(cells, owners.dictionary, values, *indices)),
                schema=arrow_schema,
            )

        routed = (
            self.with_routes(items)
            .select(F.explode("_blocks").alias("_to"), *items.columns)
            .repartition("_to")
            .sortWithinPartitions("_to")
        )
        if derived:
            routed = routed.withColumns(derived).select("_to", item, *derived)
        return (
            self.cells.groupBy("_block")
            .cogroup(routed.groupBy("_to"))
            .applyInArrow(process_block, output_schema)
        )


@contextmanager
def owner_blocks(
    cells: DataFrame, owner: str, item: str, load: int = 1
) -> Iterator[OwnerBlocks]:
    """Cache ``cells`` in blocks of about ``load`` times the target rows per task.

    Pass a materialized table with one row per owner and item, so lost blocks can be recomputed.
    """
    spark = cells.sparkSession
    min_blocks = math.ceil(cells.count() / (load * rows_per_task(spark)))
    block_id = F.pmod(
        F.xxhash64(owner), F.lit(max(min_blocks, spark.sparkContext.defaultParallelism))
    )
    block_cells = cells.withColumn("_block", block_id.cast("int")).withColumnRenamed(
        item, "_item"
    )
    partitioned = (
        block_cells.repartition("_block").sortWithinPartitions("_block").persist()
    )
    try:
        block_items = (
            partitioned.select("_block", F.col("_item").alias(item))
            .distinct()
            .repartition(item)
        )
        routes = materialize(
            block_items.groupBy(item).agg(F.collect_list("_block").alias("_blocks"))
        )
        with edges_by(routes, item) as with_routes:
            yield OwnerBlocks(owner, item, partitioned, with_routes)
    finally:
        partitioned.unpersist()
