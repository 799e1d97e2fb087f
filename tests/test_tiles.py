"""Tests that the tiled matrix product skips unnecessary work on sparse data and stays exact."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwire.operators import co_occurrence, tile_product
from reelwire.operators.skew import MAX_SHARDS, ROWS_PER_TASK_SETTING, HotKeys
from reelwire.scratch import materialize
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    session_settings,
)
from tests.test_operators import create_cells_df, make_skewed_matrix


def make_sparse_item_lists(num_owners: int, num_items: int) -> list[list[int]]:
    """Generate three random items per owner, adding items -2 and -1 for every tenth owner."""
    rng = random.Random(3)
    item_lists = [sorted(rng.sample(range(num_items), 3)) for _ in range(num_owners)]
    return [
        items if owner % 10 else [-2, -1, *items]
        for owner, items in enumerate(item_lists)
    ]


def count_cooccurrences(item_lists: list[list[int]], min_count: int) -> list[tuple]:
    counts = Counter(pair for items in item_lists for pair in combinations(items, 2))
    return [(*pair, n) for pair, n in counts.items() if n >= min_count]


def test_infrequent_pairs_are_pruned_before_sorting(monkeypatch):
    item_lists = make_sparse_item_lists(20_000, 5_000)
    sort_sizes = []
    original_argsort = np.argsort
    common_fields = {
        "tile": 0,
        "value": 1.0,
        "is_high": False,
        "is_diagonal": True,
        "threshold": 50,
    }
    cells = pa.Table.from_pylist(
        [
            {"owner": owner, "item": item} | common_fields
            for owner, items in enumerate(item_lists)
            for item in items
        ]
    )

    def spy_argsort(keys, **kwargs):
        sort_sizes.append(len(keys))
        return original_argsort(keys, **kwargs)

    monkeypatch.setattr(np, "argsort", spy_argsort)
    actual = pa.Table.from_batches(
        tile_product.multiply_tiles(cells.to_batches())
    ).to_pydict()
    assert_rows_equal(
        zip(actual["item_x"], actual["item_y"], actual["n"]),
        count_cooccurrences(item_lists, 50),
    )
    assert sum(sort_sizes) < 2 * sum(actual["n"])


def test_pair_moments_preserve_boundary_item_ids_and_values(spark):
    values = [-1.5, 0.0, 0.25, 0.5, 10 / 3, 5.0, 31.0, 31.5, 32.0, 128.0, 1e100]
    value_by_item = dict(zip([-(2**63), *range(-4, 5), 2**63 - 1], values, strict=True))
    cells = {
        (owner, item): value
        for owner in range(3000)
        for item, value in value_by_item.items()
    }
    result_df = co_occurrence.compute_pair_moments(create_cells_df(spark, cells), 3000)
    side_dfs = [
        result_df.select(f"item_{side}", "n", f"min_{side}", f"max_{side}")
        for side in "xy"
    ]
    item_stats_df = (
        side_dfs[0].union(side_dfs[1]).groupBy(side_dfs[0].columns).agg(F.count("*"))
    )
    assert_rows_equal(
        item_stats_df,
        [(item, 3000, value, value, 10) for item, value in value_by_item.items()],
    )


def measure_tile_sizes(
    spark, monkeypatch, item_lists: list[list[int]], rows_per_task: int
) -> list[int]:
    """Run and verify the product, then return the cell count of each tile with a regular block."""
    captured_dfs = []
    original_tile_rows = co_occurrence.tile_rows

    def spy_tile_rows(cells_df, num_blocks, *args):
        tiles_df = original_tile_rows(cells_df, num_blocks, *args)
        captured_dfs.append(
            tiles_df.filter(
                F.col("tile") < num_blocks * 2 * num_blocks * (MAX_SHARDS + 1)
            )
        )
        return tiles_df

    monkeypatch.setattr(co_occurrence, "tile_rows", spy_tile_rows)
    cells = {
        (owner, item): 1 for owner, items in enumerate(item_lists) for item in items
    }
    pair_cols = F.least("item_x", "item_y"), F.greatest("item_x", "item_y")
    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)}):
        result_df = co_occurrence.compute_pair_moments(create_cells_df(spark, cells), 8)
        assert_rows_equal(
            result_df.select(*pair_cols, "n"), count_cooccurrences(item_lists, 8)
        )
    return [size for _, size in captured_dfs[0].groupBy("tile").sum("size").collect()]


def test_sparse_matrix_with_hot_item_uses_few_tiles(spark, monkeypatch):
    item_lists = [[-3, *items] for items in make_sparse_item_lists(10_000, 3_000)]
    sizes = measure_tile_sizes(spark, monkeypatch, item_lists, 500)
    assert len(sizes) < 500 and max(sizes) <= 2 * 500


def test_dense_matrix_uses_narrow_blocks(spark, monkeypatch):
    sizes = measure_tile_sizes(spark, monkeypatch, [list(range(400))] * 10, 400)
    assert len(sizes) == 10 * 11 // 2


def test_cells_use_single_sort_key_and_compact_ids_in_shuffle(spark):
    item_lists = [
        [10**10 + item for item in items]
        for items in make_sparse_item_lists(2_000, 1_000)
    ]
    cells_df = create_cells_df(
        spark,
        {(owner, item): 1 for owner, items in enumerate(item_lists) for item in items},
    )
    blocked_df, num_blocks = co_occurrence.assign_blocks(cells_df, 1)
    tiles_df = co_occurrence.tile_rows(
        blocked_df, num_blocks, HotKeys(["owner"]), co_occurrence.Moments()
    )
    assert re.search(
        r"Sort \[owner#\d+L ASC NULLS FIRST\]", get_executed_plan(tiles_df)
    )
    assert tiles_df.agg(F.max(F.size("items"))).head()[0] == 2
    pair_cols = F.least("item_x", "item_y"), F.greatest("item_x", "item_y")
    assert_rows_equal(
        co_occurrence.compute_pair_moments(cells_df, 2).select(*pair_cols, "n"),
        count_cooccurrences(item_lists, 2),
    )


@pytest.mark.parametrize("busy_owner_cells", [20, 500, 100_000])
def test_duplicate_cells_are_averaged_and_counted_once(spark, busy_owner_cells):
    rng = random.Random(5)
    values_by_cell = {
        cell: rng.choices(range(-1, 7), k=rng.randint(1, 3))
        for cell in make_skewed_matrix()
    }
    values_by_cell[max(values_by_cell)] *= 3000
    rows = [
        (*cell, value) for cell, values in values_by_cell.items() for value in values
    ]
    duplicates_df = materialize(
        create_df(spark, "owner long, item long, value int", *rows)
    )
    means_df = create_cells_df(
        spark,
        {cell: sum(values) / len(values) for cell, values in values_by_cell.items()},
    )
    expected = co_occurrence.compute_pair_moments(means_df, 6).collect()
    assert expected
    assert_rows_equal(
        co_occurrence.compute_pair_moments(duplicates_df, 6, busy_owner_cells), expected
    )
