import re
from random import Random

import pyarrow as pa
import pytest

from reelwire.llm.common.batches import (
    BATCH_BYTES,
    BATCH_SETTING,
    map_batches,
    iter_text_slices,
)
from reelwire.llm.common.frames import bounded_sample, join_lookup
from reelwire.llm.common.words import Words, spaced
from reelwire.operators.skew import ROWS_PER_TASK_SETTING
from tests.support.frames import (
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    session_settings,
)


def test_slices_preserve_all_texts_and_have_bounded_size():
    texts = ["x" * length for length in (0, 3, 500, 9, 9, 0, 30)]
    slices = list(iter_text_slices(pa.array(texts), slice_bytes=20))
    assert sum(slices, []) == texts
    assert all(len("".join(text_slice[:-1])) < 20 for text_slice in slices)
    assert list(iter_text_slices(pa.array([], pa.string()))) == [[]]


def test_batch_size_limit_applies_to_first_job_in_session(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch([[len(batch)], [batch.nbytes]], ["rows", "bytes"])

    spark.conf.unset(BATCH_SETTING)
    texts_df = spark.range(2_000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    row_counts, byte_sizes = zip(
        *collect_rows(map_batches(texts_df, measure_batches, "rows long, bytes long"))
    )
    assert sum(row_counts) == 2_000
    assert max(byte_sizes) < 1.1 * BATCH_BYTES


def test_word_hashes_are_consistent_and_collision_free():
    rng = Random(1)
    texts = [
        "".join(rng.choices("abAé😀\0  \n", k=rng.randrange(30))) for _ in range(2000)
    ]
    words = [word for text in texts for word in re.findall("[^ \n]+", text.lower())]
    pairs = set(zip(words, Words.of(texts, spaced).hashes().tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len({word_hash for _, word_hash in pairs})


def test_sample_is_full_size_distinct_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    sample = collect_rows(bounded_sample(df, 200))
    assert len(set(sample)) == 200
    assert collect_rows(bounded_sample(df.repartition(7), 200)) == sample


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, True), (99, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, as_if_huge, limit, is_broadcast
):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: str(limit)}):
        unmatched_df = join_lookup(
            spark.range(103), spark.range(100), ["id"], "left_anti"
        )
    assert ("Broadcast" in get_executed_plan(unmatched_df)) == is_broadcast
    assert_rows_equal(unmatched_df, [(100,), (101,), (102,)])


def test_duplicates_do_not_bias_sample(spark):
    skewed_df = spark.range(100_000).selectExpr("least(id, 39) AS id")
    assert bounded_sample(skewed_df, 50).count() == 40
    assert (
        bounded_sample(skewed_df, 9).collect()
        == bounded_sample(spark.range(40), 9).collect()
    )
