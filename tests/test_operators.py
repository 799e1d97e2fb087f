"""Tests for the generic operators against brute-force results, with hot keys and edge cases."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwire.functions import moments
from reelwire.operators import co_occurrence, tile_product
from reelwire.operators.components import connected_components
from reelwire.operators.lists import cross_join_entries
from reelwire.operators.ranking import (
    keep_first,
    add_global_row_number,
    top_k_per_group,
)
from reelwire.operators.skew import HotKeys, lookup_join
from reelwire.scratch import materialize
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows are identical and some keys are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id") % 400)
    value = F.when(F.col("id") % 3 > 0, F.col("id"))
    return materialize(spark.range(3000).select(key.alias("key"), value.alias("value")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, skewed, how, first_key):
    entries = [(key, name) for key in range(first_key, 300) for name in "ab"]
    lookup_df = create_df(spark, "key int, name string", *entries, (None, "null"))
    salted_df = lookup_join(skewed, lookup_df, "key", how)
    assert "_salt" in get_executed_plan(salted_df)
    assert_rows_equal(salted_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salting_splits_a_group_of_duplicate_rows(as_if_huge, skewed, hot_key):
    df = skewed.replace(0, hot_key, "key")
    hot_keys = HotKeys.find(df, ["key"])
    group_sizes_df = hot_keys.scatter(df).groupBy(hot_keys.salted_keys).count()
    assert [row.key for row in hot_keys.table.collect()] == [hot_key]
    assert group_sizes_df.agg(F.max("count")).head()[0] <= 500


def test_small_lookup_is_broadcast(spark, skewed):
    plan = get_executed_plan(
        lookup_join(skewed, create_df(spark, "key bigint", (0,)), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("k", [1, 3, 1200])
def test_top_k_per_group(spark, k):
    df = spark.range(3000).withColumn("key", F.when(F.col("id") % 2 == 0, "even"))
    expected = [(n, None if n % 2 else "even", n // 2 + 1) for n in range(2 * k)]
    assert_rows_equal(top_k_per_group(df, ["key"], ["id"], k), expected)


def test_group_limit_is_applied_before_shuffle(skewed):
    plan = get_executed_plan(keep_first(skewed, ["key"], ["value"]))
    assert plan.index("Exchange") < plan.index(", 1, Partial")


@pytest.mark.parametrize("size", [0, 1, 300_000])
def test_global_row_number_has_no_gaps_across_partitions(spark, size):
    df = spark.range(size).withColumn(
        "padding", F.sha2(F.col("id").cast("string"), 256)
    )
    numbered_df, count = add_global_row_number(df, [F.desc("id")], "position")
    assert (
        count
        == size
        == numbered_df.filter(F.col("position") == size - F.col("id")).count()
    )
    assert size < 2 or len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize("per_chunk", [100, 4])
def test_cross_join_entries_with_single_and_multiple_chunks(spark, per_chunk):
    entries = [(n, f'"é\\{n}' if n % 5 else None) for n in range(1, 30)]
    entries_df = create_df(spark, "divisor int, name string", *entries)
    result_df = cross_join_entries(
        spark.range(20), entries_df, lambda e: F.col("id") % e.divisor == 0, per_chunk
    )
    assert_rows_equal(
        result_df,
        [(n, *entry) for n in range(20) for entry in entries if n % entry[0] == 0],
    )
    assert ("Join" in get_executed_plan(result_df)) == (per_chunk < len(entries))


def test_connected_components_of_chains_stars_and_loops(spark):
    shuffled_nodes = random.Random(0).sample(range(2000, 2100), 100)
    components = [list(range(300)), shuffled_nodes, list(range(-500, 0)), [5000, 5001]]
    edges = [edge for chain in components[:2] for edge in zip(chain, chain[1:])]
    edges += [(-1, leaf) for leaf in components[2]] + [
        (5000, 5001),
        (5001, 5000),
        (9000, 9000),
        (1, None),
    ]
    actual = defaultdict(list)
    for node, component_id in collect_rows(
        connected_components(create_df(spark, "x long, y long", *edges), "x", "y")
    ):
        actual[component_id].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, components))
    assert all(component_id in members for component_id, members in actual.items())


def make_skewed_matrix(heavy_owners: int = 7) -> dict[tuple[int, int], float]:
    """Build an owner-item matrix with three hot items, owners of every item and a constant item."""
    rng = random.Random(2)
    return {
        (owner, item): 10 / 3 if item == 5 else rng.choice([1, 2, 2.5, 10 / 3, 5])
        for owner in range(250)
        for item in range(-3, 45)
        if owner < heavy_owners
        or rng.random() < (0.9 if item < 0 else 0.12 if item < 40 else 0.0)
    }


def create_cells_df(spark, cells: dict[tuple[int, int], float]):
    rows = [(*key, float(value)) for key, value in cells.items()]
    return materialize(create_df(spark, "owner long, item long, value double", *rows))


def check_pair_moments(spark, min_shared, busy_owner_cells, heavy_owners=7):
    cells = make_skewed_matrix(heavy_owners)
    expected = []
    for a, b in combinations(sorted({item for _, item in cells}), 2):
        points = [
            (cells[o, a], cells[o, b])
            for o in range(250)
            if (o, a) in cells and (o, b) in cells
        ]
        if len(points) >= min_shared:
            x, y = zip(*points)
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected.append(
                (
                    a,
                    b,
                    len(x),
                    round(float(np.corrcoef(x, y)[0, 1]), 9) if has_variance else None,
                )
            )
    result_df = co_occurrence.compute_pair_moments(
        create_cells_df(spark, cells), min_shared, busy_owner_cells
    )
    pair_cols = F.least("item_x", "item_y"), F.greatest("item_x", "item_y")
    assert_rows_equal(result_df.select(*pair_cols, "n", moments.pearson()), expected)


@pytest.mark.parametrize(
    ("min_shared", "busy_owner_cells"), [(1, 20), (11, 20), (11, 999), (999, 20)]
)
def test_pair_moments_match_brute_force(spark, min_shared, busy_owner_cells):
    check_pair_moments(spark, min_shared, busy_owner_cells)


@pytest.mark.parametrize("busy_owner_cells", [20, 999])
def test_pair_moments_with_split_tiles_and_slices(
    spark, as_if_huge, monkeypatch, busy_owner_cells
):
    monkeypatch.setattr(tile_product, "PRODUCTS_PER_SLICE", 10)
    monkeypatch.setattr(tile_product, "CELLS_PER_STEP", 50)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        check_pair_moments(spark, 11, busy_owner_cells)


def test_pair_moments_include_heavy_owners_beyond_isolation_limit(spark, as_if_huge):
    check_pair_moments(spark, 50, 20, heavy_owners=45)


def test_tile_row_count_does_not_exceed_pair_count(spark, as_if_huge):
    cells = make_skewed_matrix(heavy_owners=0)
    num_pairs = sum(
        n * (n - 1) // 2 for n in Counter(owner for owner, _ in cells).values()
    )
    blocked_df, num_blocks = co_occurrence.assign_blocks(
        create_cells_df(spark, cells), 1
    )
    tiles_df = co_occurrence.tile_rows(
        blocked_df, num_blocks, HotKeys(["owner"]), co_occurrence.Moments()
    )
    assert num_blocks > 20 and tiles_df.count() <= num_pairs


@pytest.mark.parametrize("busy_owner_cells", [20, 999])
def test_overlapping_pairs_match_brute_force(spark, as_if_huge, busy_owner_cells):
    cells = make_skewed_matrix()
    owners_by_item = defaultdict(set)
    for owner, item in cells:
        owners_by_item[item].add(owner)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(owners_by_item.items()), 2)
        if min(len(x), len(y)) >= 35 and len(x & y) / len(x | y) >= 0.16
    ]
    result_df = co_occurrence.find_overlapping_pairs(
        create_cells_df(spark, cells), 35, 0.16, busy_owner_cells
    )
    pair_cols = F.least("item_x", "item_y"), F.greatest("item_x", "item_y")
    assert_rows_equal(result_df.select(*pair_cols, "n", "overlap"), expected)


def test_tile_product_is_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(tile_product, "CELLS_PER_STEP", 5)
    common_fields = {
        "value": 1.0,
        "is_high": False,
        "is_diagonal": True,
        "threshold": 3,
    }
    cells = pa.Table.from_pylist(
        [
            {"tile": tile, "owner": owner, "item": 2 * tile + side} | common_fields
            for tile, num_owners in enumerate([3, 2, 1, 9, 3])
            for owner in range(num_owners)
            for side in (0, 1)
        ]
    )
    for batch_size in (1, 2, 6, 7, 99):
        actual = pa.Table.from_batches(
            tile_product.multiply_tiles(cells.to_batches(batch_size))
        )
        assert actual.select(["item_x", "n"]).to_pydict() == {
            "item_x": [0, 6, 8],
            "n": [3, 9, 3],
        }


def create_vectors_df(spark, vectors: np.ndarray):
    list_array = pa.ListArray.from_arrays(
        range(0, vectors.size + 1, vectors.shape[1]), vectors.ravel()
    )
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": list_array})
    )
    return materialize(df)
