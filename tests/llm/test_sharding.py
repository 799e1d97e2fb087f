import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelwire.llm import queries
from reelwire.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.llm.support import with_conflicting_columns
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    records,
)

RECORDS_SCHEMA = "id long, key long, size long"


def shard_records(df, num_shards: int):
    return assign_shards(
        df, num_shards, size=F.col("size"), key=F.col("key"), record_id=F.col("id")
    )


def assert_balanced(rows: list, num_shards: int) -> None:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    target_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    assert sorted(rows_by_shard) == list(range(num_shards))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            TOLERANCE * target_size, max_row_size
        )


def make_skewed_records(spark):
    """Create skewed data: a third of the rows share one key, and size grows quadratically with the key."""
    keyed_df = spark.range(20_000).selectExpr(
        "id", "if(id % 3 = 0, 2000, pmod(hash(id), 4000)) key"
    )
    return keyed_df.withColumn("size", F.expr("1 + key * key div 5000"))


@pytest.mark.parametrize("shards", [1, 7, 150])
def test_shards_are_balanced_key_ranges(spark, shards):
    rows = shard_records(make_skewed_records(spark), shards).collect()
    assert_balanced(rows, shards)
    assert sorted(row.id for row in rows) == list(range(20_000))
    keys = [row.key for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert keys == sorted(keys)


def test_only_hot_key_is_split_across_shards(spark):
    df = spark.range(12_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 2000) key", "10 size"
    )
    result = shard_records(df, 8)
    split_keys_df = (
        result.groupBy("key").agg(F.count_distinct("shard").alias("n")).where("n > 1")
    )
    assert_rows_equal(split_keys_df, [(0, 3)])


@pytest.mark.parametrize("repeated_id", ["7", "null"])
def test_shards_stay_balanced_with_heavily_duplicated_record(spark, repeated_id):
    columns = (
        f"if(id % 3 = 0, {repeated_id}, id) id",
        "if(id % 3 = 0, 0, hash(id)) key",
        "10 size",
    )
    df = spark.range(9000).selectExpr(*columns)
    result = assign_shards(df, 24, size=df["size"], key=df["key"], record_id=df["id"])
    assert_balanced(result.collect(), 24)
    assert_rows_equal(result.drop("shard", "slot"), df)


def test_sharding_is_independent_of_input_partitioning(spark, as_if_huge):
    df = make_skewed_records(spark).where("id < 3000")
    assert_rows_equal(
        shard_records(df.repartition(5), 4), shard_records(df.coalesce(1), 4)
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None, None), (None, 2**63 - 1, 5), (2, -(2**63), -3), *[(3, 0, 9)] * 3]
    df = with_conflicting_columns(
        create_df(spark, RECORDS_SCHEMA, *rows), "range", "position", "shard"
    )
    result = shard_records(df, 24)
    assert_rows_equal(result.drop("shard", "slot"), df.drop("shard"))
    assert_rows_equal(
        result.where("id = 3").select("shard", "slot"), [(3, 0), (10, 0), (16, 0)]
    )
    assert_rows_equal(
        shard_records(df, 1).where("id = 3").select("slot"), zip([2, 3, 4])
    )
    assert_rows_equal(shard_records(df.limit(0), 24), [])
    assert_rows_equal(
        shard_records(df.where("id = 1"), 3).select("shard", "slot"), [(0, 0)]
    )


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(shard_records(make_skewed_records(spark), 3), str(tmp_path / "shards"))
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("*/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 20_000
    assert all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_query_uses_built_in_functions_only(spark, sample_dir):
    result = queries.document_shards(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_executed_plan(result)
    )
    assert_balanced(result.collect(), 24)
    encoded_docs = [
        (doc["doc_id"], doc["text"].encode())
        for doc in records(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    ]
    assert_rows_equal(result.select("doc_id", "size", "text_crc32", "law"), expected)
