"""Size-balanced sharding using sample-based range partitioning.

Records are sampled with probability weighted by size, and the sample's quantiles become splitters.
Exact sizes are then computed for each range. Oversized ranges are resampled and split again, by
record id if they hold a single hot key. If duplicates of one record fill a range, they are salted
first. Each shard consists of consecutive ranges.

Only built-in functions run on the records. The driver collects the samples and one row per range.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reelwire.functions.arrays import bind_once, literal_array
from reelwire.llm.common.frames import temp_column_name
from reelwire.operators.skew import rows_per_task
from reelwire.schemas import BIGINT, DOUBLE, INT, schema
from reelwire.scratch import materialize

TOLERANCE = 0.02
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 16

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_POSITION_SCHEMA = schema(key=BIGINT, tie=BIGINT)

Position = tuple[int, int]


def _find_range_index(position: Column, splitters: list[Position]) -> Column:
    """Count the sorted splitters at or before ``position`` using binary search."""
    bounds = literal_array(
        [{"key": key, "tie": tie} for key, tie in splitters], _POSITION_SCHEMA
    )
    strides = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.get(bounds, index + stride - 1) <= target
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(literal_array(strides, INT), F.lit(0), advance)

    return bind_once(position, binary_search)


@dataclass(frozen=True)
class _Ranges:
    """The non-empty ranges between splitters, in order, with exact statistics for each."""

    records: DataFrame
    splitters: list[Position]
    measures: list[Row]

    @classmethod
    def weigh(cls, records: DataFrame, splitters: list[Position]) -> "_Ranges":
        records = records.withColumn(
            "range", _find_range_index(F.col("position"), splitters)
        )
        stats_df = records.groupBy("range").agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        return cls(records, splitters, sorted(stats_df.collect()))

    def spans(self, num_shards: int) -> list[tuple[Row, float, float]]:
        """Return ``(stats, start, end)`` for each range, scaled so that a shard has length 1."""
        ends = list(accumulate(stats.size for stats in self.measures))
        scale = num_shards / max([1, *ends[-1:]])
        return [
            (s, (end - s.size) * scale, end * scale)
            for s, end in zip(self.measures, ends)
        ]

    def overfull(self, num_shards: int, tolerance: float) -> list[tuple[Row, int]]:
        """Return each oversized range with the number of subranges to split it into.

        A range is oversized if it has too many rows for one task, or if it straddles a shard
        boundary so far that neither shard can hold it within tolerance.
        """
        max_rows = rows_per_task(self.records.sparkSession)
        oversized = []
        for stats, start, end in self.spans(num_shards):
            slack = (
                max(tolerance, (end - start) * stats.largest / max(1, stats.size)) / 2
            )
            num_boundaries = max(
                0, math.ceil(end - slack) - math.floor(start + slack) - 1
            )
            num_splits = max(
                RANGES_PER_SHARD * num_boundaries, 2 * ((stats.rows - 1) // max_rows)
            )
            if num_splits and stats.rows > 1:
                oversized.append((stats, num_splits))
        return oversized

    def refined(self, num_shards: int, tolerance: float) -> "_Ranges":
        """Split recursively until every remaining oversized range holds a single position."""
        splittable = [
            (s, n) for s, n in self.overfull(num_shards, tolerance) if s.first != s.last
        ]
        return (
            self.subdivided(splittable).refined(num_shards, tolerance)
            if splittable
            else self
        )

    def _samples(
        self, oversized: list[tuple[Row, int]]
    ) -> dict[int, list[tuple[Position, float]]]:
        """Return sorted samples per range, each weighted by the total size it represents."""
        strides = [None] * (len(self.splitters) + 1)
        for stats, num_splits in oversized:
            strides[stats.range] = (stats.size + stats.rows) / (
                num_splits * SAMPLES_PER_RANGE
            )
        stride = literal_array(strides, DOUBLE)[F.col("range")]
        size = F.col("size") + 1
        uniform = (
            F.shiftrightunsigned(F.xxhash64("position", F.lit(len(strides))), 11)
            / 2.0**53
        )
        sampled_df = (
            self.records.filter(uniform * stride < size)
            .groupBy("range", "position")
            .agg(F.sum(F.greatest(size, F.ceil(stride))))
        )
        samples = {stats.range: [] for stats, _ in oversized}
        for range_index, position, weight in sorted(sampled_df.collect()):
            samples[range_index].append((tuple(position), weight))
        return samples

    def subdivided(self, oversized: list[tuple[Row, int]]) -> "_Ranges":
        splitters = set(self.splitters)
        samples = self._samples(oversized)
        for stats, num_splits in oversized:
            # Always include the last position to guarantee progress even with a poor sample.
            split_points = [
                *_quantiles(samples[stats.range], num_splits),
                tuple(stats.last),
            ]
            if stats.first.key == stats.last.key:
                splitters.update(split_points)
                continue
            for key, count in Counter(key for key, _ in split_points).items():
                splitters.add((key, _LOWEST))
                if count > 1 and key < _HIGHEST:
                    splitters.add((key + 1, _LOWEST))
        return _Ranges.weigh(self.records, sorted(splitters))


def _quantiles(sample: list[tuple[Position, float]], num_splits: int) -> list[Position]:
    total = sum(weight for _, weight in sample)
    quantiles = []
    for (position, _), cum_weight in zip(
        sample, accumulate(weight for _, weight in sample)
    ):
        quantiles += [position] * (
            min(num_splits - 1, cum_weight * num_splits // total) - len(quantiles)
        )
    return quantiles


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size: Column,
    key: Column,
    record_id: Column,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shards and slots are ordered by the integer ``key``; pass a hash for a pseudorandom order. A
    shard's size deviates from the mean by at most ``tolerance`` times the mean, or by the largest
    record size if that is greater. Rows with the same key share a shard unless that would violate
    this bound.

    Null keys sort first and null sizes count as 0. Rows with the same key and ``record_id`` get
    consecutive slots, unless there are too many for one task or for the bound. In that case the
    duplicates are salted and all rows are materialized once; only then can the result depend on
    the input partitioning. With fewer records than shards, some shards are empty. Existing
    ``shard`` and ``slot`` columns are replaced. The input is read twice and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    position = F.struct(
        F.coalesce(key.cast(BIGINT), F.lit(_LOWEST)).alias("key"),
        F.xxhash64(record_id).alias("tie"),
    )
    weight = F.greatest(size.cast(BIGINT), F.lit(0))
    record_col = temp_column_name()
    df = df.withColumn(
        record_col, F.struct(position.alias("position"), weight.alias("size"))
    )
    position = F.col(record_col)["position"]
    splitters = []
    while True:
        records = materialize(df.select(f"{record_col}.*"))
        ranges = _Ranges.weigh(records, splitters).refined(num_shards, tolerance)
        splitters = ranges.splitters
        skewed_ranges = [
            stats.range for stats, _ in ranges.overfull(num_shards, tolerance)
        ]
        if not skewed_ranges:
            return _with_shard_and_slot(df, position, ranges, num_shards).drop(
                record_col
            )
        salted_hash = F.xxhash64(position, F.monotonically_increasing_id())
        tiebreaker = F.when(
            _find_range_index(position, splitters).isin(skewed_ranges), salted_hash
        )
        salted = F.col(record_col).withField(
            "position.tie", tiebreaker.otherwise(position["tie"])
        )
        df = materialize(df.withColumn(record_col, salted))


def _with_shard_and_slot(
    df: DataFrame, position: Column, ranges: _Ranges, num_shards: int
) -> DataFrame:
    """Add ``shard`` and ``slot``, assigning each range to the shard that contains its midpoint."""
    shard_ids = [0] * (len(ranges.splitters) + 1)
    slot_offsets = [0] * (len(ranges.splitters) + 1)
    row_counts = Counter()
    for stats, start, end in ranges.spans(num_shards):
        shard = min(num_shards - 1, int((start + end) / 2))
        shard_ids[stats.range], slot_offsets[stats.range] = shard, row_counts[shard]
        row_counts[shard] += stats.rows

    range_col = temp_column_name()
    row_index = F.row_number().over(Window.partitionBy(range_col).orderBy(position)) - 1
    output_cols = {
        "shard": literal_array(shard_ids, INT)[F.col(range_col)],
        "slot": literal_array(slot_offsets, BIGINT)[F.col(range_col)] + row_index,
    }
    bucketed_df = df.withColumn(
        range_col, _find_range_index(position, ranges.splitters)
    )
    return bucketed_df.withColumns(output_cols).drop(range_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each file holds consecutive slots in order. Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
