"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized result has truncated lineage, survives executor loss and has accurate size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelwire.sources.files import Folder

_workspaces: dict[tuple[str, str], Folder] = {}
_workspaces_lock = threading.Lock()
_scoped_tables: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwire-"))
    return sc.getCheckpointDir()


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _get_workspace(spark: SparkSession) -> Folder:
    """Get or create this application's subdirectory of the checkpoint directory."""
    with _workspaces_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _workspaces:
            parent = Folder(spark, checkpoint_dir)
            name = _make_unique_name("reelwire")
            parent.make_temporary(name)
            _workspaces[key] = Folder(spark, f"{parent.path}/{name}")
        return _workspaces[key]


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique temporary path that is valid for the lifetime of the application."""
    return f"{_get_workspace(spark).path}/{_make_unique_name(prefix)}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Evaluate ``rows`` once, write the result to Parquet and read it back with ``spark``."""
    spark = spark or rows.sparkSession
    workspace = _get_workspace(spark)
    name = _make_unique_name("table")
    if (tables := _scoped_tables.get()) is not None:
        tables.append((workspace, name))
    rows.write.parquet(f"{workspace.path}/{name}")
    return spark.read.schema(rows.schema).parquet(f"{workspace.path}/{name}")


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the table with the metrics observed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table with its row count."""
    table, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return table, metrics["count"]


@contextmanager
def scope() -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block on exit."""
    tables: list[tuple[Folder, str]] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for workspace, name in tables:
            workspace.remove_own(name)
