"""Joins that handle data skew by broadcasting or by salting hot keys."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.operators.frames import can_broadcast, fits_in_tasks
from reelwire.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

ROWS_PER_TASK_SETTING = "spark.reelwire.rowsPerTask"
ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 10_000
MAX_SHARDS = 10_000
SAMPLED_ROWS_PER_SHARD = 200

SHARDS, SALT = "_shards", "_salt"


def rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows of one key that a single task is expected to handle."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


@dataclass(frozen=True)
class HotKeys:
    """Keys that are too frequent for one task, with the shard count for each.

    The list only affects partitioning: an unlisted key is joined without being split, with the
    same result. ``table`` is None if there are no hot keys.
    """

    keys: list[str]
    table: DataFrame | None = None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect keys that exceed the target rows per task. Small inputs are not scanned."""
        if fits_in_tasks(df):
            return cls(list(keys))
        return cls.above(df, keys, rows_per_task(df.sparkSession))

    @classmethod
    def above(
        cls, df: DataFrame, keys: Sequence[str], rows_per_shard: int
    ) -> "HotKeys":
        """Detect keys with more than ``rows_per_shard`` rows, as estimated from a sample."""
        fraction = min(1.0, SAMPLED_ROWS_PER_SHARD / rows_per_shard)
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        return cls.by_load(counts, keys, F.col("count") / (fraction * rows_per_shard))

    @classmethod
    def by_load(
        cls, key_stats: DataFrame, keys: Sequence[str], load: Column
    ) -> "HotKeys":
        """Select keys whose ``load``, measured in tasks, is greater than one.

        Only the ``MAX_HOT_KEYS`` heaviest keys are kept, which bounds the broadcast size.
        """
        table, count = materialize_with_count(
            key_stats.select(
                *keys, F.least(F.ceil(load), F.lit(MAX_SHARDS)).alias(SHARDS)
            )
            .filter(F.col(SHARDS) > 1)
            .orderBy(F.desc(SHARDS))
            .limit(MAX_HOT_KEYS)
        )
        if count == MAX_HOT_KEYS:
            log.warning(
                "only the %d heaviest values of %s are split", count, ", ".join(keys)
            )
        return cls(list(keys), table if count else None)

    def __bool__(self) -> bool:
        return self.table is not None

    @property
    def salted_keys(self) -> list[str]:
        return [*self.keys, SALT] if self else self.keys

    def _with_shards(self, df: DataFrame) -> DataFrame:
        # Struct equality is null-safe, so the unmatched null keys of a left join are salted too.
        shard_counts = self.table.select(F.struct(*self.keys).alias("_hot"), SHARDS)
        joined = df.join(
            F.broadcast(shard_counts), F.struct(*self.keys) == F.col("_hot"), "left"
        )
        return joined.drop("_hot").fillna({SHARDS: 1})

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt each row into one shard of its key; hashing the partition ID spreads duplicates."""
        if not self:
            return df
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.col(SHARDS))
        return self._with_shards(df).withColumn(SALT, salt).drop(SHARDS)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all shards of its key."""
        return self.copies(df).drop(SHARDS) if self else df

    def copies(self, df: DataFrame) -> DataFrame:
        """Replicate each row per shard, adding the shard index ``SALT`` and count ``SHARDS``."""
        if not self:
            return df.withColumns({SHARDS: F.lit(1), SALT: F.lit(0)})
        salts = F.explode(F.sequence(F.lit(0), F.col(SHARDS) - 1))
        return self._with_shards(df).withColumn(SALT, salts)

    def deal(self, df: DataFrame, tasks: int) -> DataFrame:
        """Salt the rows and repartition them by salted key into ``tasks`` partitions."""
        return self.scatter(df).repartition(tasks, *self.salted_keys)

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the hot keys of ``facts``."""
        salted = self.deal(facts, tasks) if tasks else self.scatter(facts)
        return salted.join(self.replicate(lookup), self.salted_keys, how).drop(SALT)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    keys_from: DataFrame | None = None,
    costly_facts: bool = False,
    measure: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise, unless the facts are too few to
    overload any task, their hot keys are detected and salted, at the cost of an extra scan.

    Args:
        hot: precomputed hot keys, if available.
        keys_from: a cheaper DataFrame with the same skew, scanned instead of the facts.
        costly_facts: materialize the facts to avoid computing them twice.
        measure: materialize the lookup to get its actual size before shuffling a large fact
            table. Spark overestimates the output of a join or a selective filter.
        tasks: partition count if the facts are shuffled; see ``estimate_num_partitions``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if measure and not fits_in_tasks(facts) and not can_broadcast(lookup):
        lookup = materialize(lookup)
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    if hot is not None:
        return hot.join(facts, lookup, how, tasks)
    if costly_facts:
        facts = materialize(facts)
    hot = HotKeys.find(facts if keys_from is None else keys_from, keys)
    return hot.join(facts, lookup, how, tasks)
