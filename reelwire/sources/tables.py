"""Versioned Parquet tables with atomic commits.

Spark's built-in ``append`` and ``overwrite`` modes can leave partial output. Here, each write goes
to a staging folder, which a single rename commits as the next table version. A manifest inside it
lists the folders that make up that snapshot. The file system must support atomic folder renames.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwire.operators.frames import create_literal_df
from reelwire.sources.files import Folder

MANIFEST_FILE = "_contents.json"
PARTITION_COLUMN = "partition"
DATA_FILES_GLOB = "v*/*.parquet"

Progress = dict[str, int]


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table after this one opened it."""


def _format_version_folder(version: int) -> str:
    return f"v{version:08d}"


def _parse_version(folder: str) -> int:
    return int(folder.split("/")[0][1:])


def _parse_partition(folder: str) -> str:
    return folder.partition(f"/{PARTITION_COLUMN}=")[2]


class Table:
    """A snapshot of a table taken when it is opened, plus commits made through this instance.

    A write may include ``progress``, such as ``{"archives": 7}``. It is committed with the rows, so
    after a restart ``Table.progress`` records exactly how much of that input has been ingested.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self._root = Folder(spark, path)
        self._own_versions: list[int] = []
        self._folders: list[str] = []
        self.progress: Progress = {}
        self.schema = self._declared_schema = schema
        version_folders = [
            name for name in self._root.names() if re.fullmatch(r"v\d{8}", name)
        ]
        self.version = max(map(_parse_version, version_folders), default=0)
        if self.exists:
            manifest = json.loads(
                self._root.read_text(f"{max(version_folders)}/{MANIFEST_FILE}")
            )
            self._folders = manifest["folders"]
            self.progress = manifest["progress"]
            self.schema = schema or StructType.fromJson(manifest["schema"])

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def partitions(self) -> set[str]:
        return set(map(_parse_partition, self._folders)) - {""}

    @property
    def paths(self) -> list[str]:
        """Paths of the Parquet folders in the current snapshot, for external readers."""
        return [f"{self._root.path}/{folder}" for folder in self._folders]

    def read(
        self, after_version: int = 0, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to later versions or to specific partitions."""
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written at {self._root.path}")
        folders = [
            folder for folder in self._folders if _parse_version(folder) > after_version
        ]
        if partitions is not None:
            if not all(map(_parse_partition, folders)):
                raise ValueError(f"{self._root.path} was written without partitions")
            folders = [
                folder for folder in folders if _parse_partition(folder) in partitions
            ]
        return self._read_folders(folders, self.schema)

    def stream(self) -> DataFrame:
        """Stream the rows of each version as it is committed, including superseded versions."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self._root.path}/{DATA_FILES_GLOB}"
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists:
            with self._staging() as staging:
                self._commit(staging, self.schema, [])

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        validate: Callable[[DataFrame], None] | None = None,
        partition: Column | None = None,
    ) -> int:
        """Append rows and return the row count. Skip the commit if there are no rows or progress.

        ``validate`` is called on the staged rows before the commit and can raise to abort it.
        """
        with self._staging() as staging:
            row_count, subpaths = self._write(df, staging, partition)
            if validate:
                validate(
                    self._read_folders(
                        [staging + subpath for subpath in subpaths], df.schema
                    )
                )
            if row_count or progress:
                added = [self._next_folder + subpath for subpath in subpaths]
                self._commit(staging, df.schema, self._folders + added, progress)
        return row_count

    def replace(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Overwrite the table and return the row count. ``df`` may read from this table."""
        with self._staging() as staging:
            row_count, _ = self._write(df, staging)
            self._commit(staging, df.schema, [self._next_folder], progress)
        return row_count

    def replace_partitions(self, df: DataFrame, partition: Column, values: list) -> int:
        """Overwrite the partitions in ``values`` (numbers, dates or simple strings) with ``df``."""
        replaced = set(map(str, values))
        retained = [
            folder
            for folder in self._folders
            if _parse_partition(folder) not in replaced
        ]
        with self._staging() as staging:
            row_count, subpaths = self._write(df, staging, partition)
            added = [
                self._next_folder + subpath
                for subpath in subpaths
                if _parse_partition(subpath) in replaced
            ]
            self._commit(staging, df.schema, retained + added)
        return row_count

    def drop_own_superseded(self, keep: int = 3) -> None:
        """Delete superseded versions this instance wrote, retaining the last ``keep`` for readers."""
        active_versions = set(map(_parse_version, self._folders)) | {self.version}
        superseded = [
            version for version in self._own_versions if version not in active_versions
        ]
        for version in superseded[: max(0, len(superseded) - keep)]:
            self._root.remove_own(_format_version_folder(version))
            self._own_versions.remove(version)

    @property
    def _next_folder(self) -> str:
        return _format_version_folder(self.version + 1)

    @contextmanager
    def _staging(self) -> Iterator[str]:
        """Yield a unique staging folder name and delete any uncommitted data on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._root.remove_own(name)

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, df: DataFrame, staging: str, partition: Column | None = None
    ) -> tuple[int, list[str]]:
        """Stage ``df`` and return the row count and the data paths relative to ``staging``."""
        observation = Observation()
        folder = Folder(self.spark, f"{self._root.path}/{staging}")
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if partition is None:
            observed_df.write.parquet(folder.path)
            return observation.get["rows"], [""]
        partitioned_df = observed_df.withColumn(PARTITION_COLUMN, partition)
        partitioned_df.write.parquet(folder.path, partitionBy=PARTITION_COLUMN)
        subpaths = [f"/{name}" for name in sorted(folder.names())]
        return observation.get["rows"], list(filter(_parse_partition, subpaths))

    def _commit(
        self,
        staging: str,
        schema: StructType,
        folders: list[str],
        progress: Progress | None = None,
    ) -> None:
        target = self._next_folder
        schema = self._declared_schema or schema
        progress = self.progress | (progress or {})
        manifest = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "progress": progress,
        }
        conflict = ConcurrentWriteError(
            f"another writer changed {self._root.path}; run the job again"
        )
        if self._root.has(target):
            raise conflict
        self._root.write_text(f"{staging}/{MANIFEST_FILE}", json.dumps(manifest))
        self._root.rename(staging, target)
        # If a concurrent writer created the target first, the rename nests the staging folder
        # inside it, where it is not visible to readers.
        if self._root.has(f"{target}/{staging}"):
            raise conflict
        self.version += 1
        self.schema, self._folders, self.progress = schema, folders, progress
        self._own_versions.append(self.version)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read back the committed rows."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of an output table."""
    return Table(spark, path).read()
