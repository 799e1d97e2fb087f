"""Shared streaming job infrastructure: checkpointing, batch progress tracking and triggers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelwire import scratch
from reelwire.sources.buckets import BucketedTable
from reelwire.sources.tables import Progress, Table, read_table

# No job drops late rows, so state is never evicted and belongs on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a restart, Spark may replay the last batch with the same ID.

    ``table`` opens an output table whose superseded versions are cleaned up after each batch.
    """

    rows: DataFrame
    stream_id: str
    number: int
    table: Callable[..., Table]

    @property
    def progress(self) -> Progress:
        """The progress marker to commit with this batch's writes so ``is_in`` can detect replays."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        if set(table.progress) - {self.stream_id}:
            raise ValueError(
                "the table was built with another checkpoint; use a new output folder"
            )
        return table.progress.get(self.stream_id, -1) >= self.number

    def merge_into(
        self,
        path: str,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Idempotently merge ``changes_df`` into a table using ``combine`` and return its rows."""
        table = self.table(path)
        if not self.is_in(table):
            df = table.read().unionByName(changes_df) if table.exists else changes_df
            table.replace(combine(df), self.progress)
        return table.read()

    def add_to(self, path: str, df: DataFrame, keys: Sequence[str]) -> BucketedTable:
        """Idempotently append ``df`` to a table bucketed by ``keys`` and return the table."""
        bucketed = BucketedTable(self.table(path, df.schema), keys)
        if not self.is_in(bucketed.table):
            bucketed.append(df, self.progress)
        return bucketed

    def publish(self, path: str, df: DataFrame) -> None:
        """Overwrite a table. This is idempotent as long as ``df`` does not depend on the table."""
        self.table(path).replace(df)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings, which a query copies on startup."""
    settings = dict(STATE_STORE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 is excessive in local mode.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``handle`` on each batch to update the table at ``result_path``."""

    stream: DataFrame
    handle: Callable[[MicroBatch], object]
    checkpoint: str
    result_path: str
    output_mode: str = "append"
    _tables: dict[str, Table] = field(default_factory=dict, init=False)

    def _table(self, path: str, schema: StructType | None = None) -> Table:
        if path not in self._tables:
            self._tables[path] = Table(self.stream.sparkSession, path, schema)
        return self._tables[path]

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.stream.sparkSession
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch.scope():
            if self.output_mode != "append":
                # An aggregation commits its state only if its output is read in full, exactly once.
                batch_df = scratch.materialize(batch_df, spark)
            self.handle(MicroBatch(batch_df, stream_id, batch_id, self._table))
        for table in self._tables.values():
            table.drop_own_superseded()

    def _start(self, **trigger: object) -> StreamingQuery:
        self._tables.clear()
        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        with _apply_state_store_defaults(self.stream.sparkSession):
            return writer.foreachBatch(self._handle_batch).start(
                checkpointLocation=self.checkpoint
            )

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        return self._start(processingTime=interval)

    def drain(self) -> DataFrame:
        """Process all available input since the last run, then stop and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return read_table(self.stream.sparkSession, self.result_path)
