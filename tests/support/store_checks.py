"""Assertions for invariants that must hold after any job appends to the score store."""

from pyspark.sql import DataFrame

from reelwire.queries.defaults import RUN_TIME
from tests.support.frames import assert_rows_equal, collect_rows, fetch_sql_rows


def assert_new_rows(
    new_df: DataFrame, expected: list[tuple], max_existing_id: int = 0
) -> None:
    """Assert that the new rows match ``expected`` and have valid IDs, scores and timestamps.

    ``expected`` holds (ticker, title, text, URL) tuples in input order.
    """
    rows = sorted(collect_rows(new_df))
    assert [row[1:5] for row in rows] == expected
    assert len({row[0] for row in rows}) == len(rows)
    for row_id, _, _, text, _, score, processed_at in rows:
        assert row_id > max_existing_id
        assert 0 <= score <= 1 and (text or score == 0.5)
        assert processed_at == RUN_TIME


def assert_store_contents(
    store_df: DataFrame, data_dir: str, expected: list[tuple]
) -> None:
    """Assert that the store has the rows from ``data_dir`` unchanged, followed by ``expected``."""
    existing_rows = fetch_sql_rows(data_dir, "FROM sentiment_scores")
    assert_rows_equal(store_df.filter("NOT is_new").drop("is_new"), existing_rows)
    assert_new_rows(
        store_df.filter("is_new").drop("is_new"),
        expected,
        max(row[0] for row in existing_rows),
    )
