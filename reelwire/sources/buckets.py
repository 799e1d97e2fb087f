"""Output tables bucketed by key hash, so that an update only touches the affected buckets."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.skew import lookup_join
from reelwire.scratch import materialize
from reelwire.sources.tables import Progress, Table

BUCKETS_SETTING = "spark.reelwire.buckets"
BUCKETS = 32


class BucketedTable:
    """A table with partitions named like ``7of32``. Existing data determines the bucket count."""

    def __init__(self, table: Table, keys: Sequence[str]):
        self.table, self._keys = table, list(keys)
        configured_buckets = table.spark.conf.get(BUCKETS_SETTING, str(BUCKETS))
        num_buckets = int(
            next(iter(table.partitions), configured_buckets).rpartition("of")[2]
        )
        self._bucket = F.concat(
            F.pmod(F.xxhash64(*keys), F.lit(num_buckets)), F.lit(f"of{num_buckets}")
        )

    def _buckets_of(self, df: DataFrame) -> list[str]:
        return [bucket for (bucket,) in df.select(self._bucket).distinct().collect()]

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by bucket to avoid writing many small files. Large buckets are split."""
        return (
            df.withColumn("_bucket", self._bucket)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``, reading only the relevant buckets."""
        keys_df = materialize(df.select(self._keys).distinct())
        stored_df = self.table.read(partitions=self._buckets_of(keys_df))
        return lookup_join(stored_df, keys_df, self._keys, "left_semi")

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        self.table.append(self.gathered(df), progress, partition=self._bucket)

    def update(
        self, changes_df: DataFrame, rebuild: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the buckets affected by ``changes_df``, applying ``rebuild`` to their rows."""
        buckets = self._buckets_of(changes_df)
        if buckets or not self.table.exists:
            rebuilt_df = rebuild(self.table.read(partitions=buckets))
            self.table.replace_partitions(rebuilt_df, self._bucket, buckets)
