import math

import numpy as np
import pytest

from reelwire.llm import queries
from reelwire.llm.search.index import KdIndex
from reelwire.llm.search.kd_tree import Euclidean, InnerProduct, KdTree, tree_order
from tests.llm.support import with_conflicting_columns
from tests.support.frames import assert_rows_equal, create_df, fetch_sql_rows


def create_vectors_df(spark, element_type: str, *rows: tuple):
    return create_df(spark, f"vec_id long, embedding array<{element_type}>", *rows)


@pytest.mark.parametrize("metric", [InnerProduct, Euclidean])
@pytest.mark.parametrize("element", ["long", "double"])
def test_search_matches_brute_force(spark, metric, element):
    rng = np.random.default_rng(1)
    points = (
        rng.integers(-4, 5, (900, 5))
        if element == "long"
        else rng.normal(size=(900, 5))
    )
    if element == "long":
        points[::3] = points[0]
    expected = []
    for query_id in range(0, 900, 10):
        distances = np.square(points - points[query_id]).sum(axis=1)
        scores = (
            points @ points[query_id] if metric is InnerProduct else -distances
        ).tolist()
        top_ids = sorted(
            set(range(900)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]

    df = create_vectors_df(spark, element, *enumerate(points.tolist()))
    index = KdIndex.build(df, shard_values=1000, leaf_size=8)
    assert index.shards == 5
    assert_rows_equal(
        index.search(df.filter("vec_id % 10 = 0"), 7, metric, block_queries=40),
        expected,
    )


def test_bounds_and_min_score_reduce_leaves_scanned():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(16_384, 3))
    query_vectors = rng.normal(size=(50, 3))
    order = tree_order(points, 16)
    tree = KdTree(order, points[order], 16)
    baseline = tree.search(query_vectors, 5, Euclidean, np.full(50, -np.inf))
    with_min_score = tree.search(query_vectors, 5, Euclidean, baseline.scores[:, 0])
    assert np.array_equal(
        baseline.ids, np.argsort(-Euclidean.scores(query_vectors, points))[:, :5]
    )
    assert with_min_score.leaves_scanned < baseline.leaves_scanned < 0.01 * 50 * 1024


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (None, [9.0]),
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [4.0]),
        (3, []),
        *invalid_rows,
    ]
    df = with_conflicting_columns(
        create_vectors_df(spark, "float", *rows), "id", "shard", "score", "vector"
    )
    expected = [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (2, 1, 1, 3.0), (2, 2, 3, 0.0)]
    expected += [(3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    index = KdIndex.build(df, shard_values=2)
    assert_rows_equal(index.search(df, 5), expected)
    assert_rows_equal(
        index.search(df.filter("vec_id = 1"), 1, skip_own_id=False), [(1, 1, 1, 5.0)]
    )
    assert_rows_equal(index.search(df.limit(0), 5), [])
    assert_rows_equal(KdIndex.build(df.limit(0)).search(df, 5), [])


def test_large_integer_scores_stay_exact(spark):
    df = create_vectors_df(
        spark, "long", (1, [2**31, 1]), (2, [2**31, 1]), (3, [2**31, 2])
    )
    result = KdIndex.build(df).search(df.filter("vec_id = 1"), 2)
    assert_rows_equal(result, [(1, 1, 3, 2**62 + 2), (1, 2, 2, 2**62 + 1)])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(sample_dir, queries.TOP_INNER_PRODUCTS_SQL)
    assert_rows_equal(queries.top_inner_products(spark, sample_dir), expected)
