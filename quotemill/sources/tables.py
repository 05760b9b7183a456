"""Versioned Parquet tables with atomic overwrite, append and upsert.

Spark writes each change to a new directory. The change is then committed with a small version file listing the
table's directories, so a job that fails before the commit leaves the table unchanged. A table supports one
writer at a time.
"""

from __future__ import annotations

import json
import math
import time
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from quotemill.operators.joins import skew_join
from quotemill.sources.files import Location, ManagedLocation
from quotemill.sources.layout import TableLayout

FOLDER_PREFIX = "rows"
# This many directories of the same tier are compacted into one, which keeps the directory count logarithmic.
MERGE_WIDTH = 8
# Grace period for active readers to finish before a writer deletes the directories and versions it has superseded.
READER_GRACE_SECONDS = 3600

# A filter applied before upserts are resolved. If it keeps a row, it must also keep all later versions of that row.
ScanFilter = Callable[[DataFrame], DataFrame]


class BatchId(NamedTuple):
    """Idempotency key for a write: the writer's name and its monotonically increasing batch number."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. `folders` maps each directory, oldest first, to the number of changes it holds.

    `lineage` is a writer-defined label for the data's source. It carries over to later versions until replaced.
    """

    number: int = 0
    schema: dict | None = None
    key: Sequence[str] = ()
    folders: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    lineage: str | None = None


class Table:
    """A versioned table at `path`. If it has a `key`, added rows are upserted on that key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        layout: TableLayout = TableLayout(),
    ):
        self.spark = spark
        self.layout = layout
        self.location = Location(spark, path)
        self._versions = self.location / "_versions"
        # HDFS raises an error when accessing a child path of a file.
        self.version = (
            TableVersion() if self.location.is_file() else self._latest_version()
        )
        self.key = list(key or self.version.key)
        self._own: dict[str, ManagedLocation] = {}
        self._retired: deque[tuple[float, ManagedLocation]] = deque()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version.number > 0

    def has(self, batch_id: BatchId) -> bool:
        """Return whether `batch_id` has already been committed."""
        return self.version.applied.get(batch_id.writer, -math.inf) >= batch_id.number

    @property
    def schema(self) -> StructType:
        """The schema of the current version."""
        if not self.exists():
            raise FileNotFoundError(f"No table at {self.location.path}")
        return StructType.fromJson(self.version.schema)

    @property
    def paths(self) -> list[str]:
        """The Parquet directories of the current version, oldest first."""
        return [f"{self.location.path}/{name}" for name in self.version.folders]

    def read(self, narrow: ScanFilter = lambda df: df) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later commits."""
        return read_layers(
            self.spark, [[path] for path in self.paths], self.schema, self.key, narrow
        )

    def create(self, schema: StructType) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish({}, schema)
        return self

    def replace(self, df: DataFrame, lineage: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self.publish(
            {self._write(df, across_files=True): 0}, df.schema, lineage=lineage
        )
        return self.read()

    def add(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append `df`, or upsert it if the table has a key. Existing data is rewritten only during compaction."""
        if batch_id and self.has(batch_id):
            return
        name = self._write(df, across_files=False)
        if self._is_empty(name, df.schema):
            self.publish(self.version.folders, df.schema, batch_id)
        else:
            self.add_folder(name, df.schema, batch_id)

    def add_folder(
        self, name: str, schema: StructType, batch_id: BatchId | None = None
    ) -> None:
        """Like `add`, but for data already written to the directory `name`, relative to the table path."""
        folders = [*self.version.folders.items(), (name, 1)]
        while (
            len(folders) >= MERGE_WIDTH and folders[-MERGE_WIDTH][1] == folders[-1][1]
        ):
            layers = [
                [f"{self.location.path}/{name}"] for name, _ in folders[-MERGE_WIDTH:]
            ]
            merged_df = read_layers(self.spark, layers, schema, self.key)
            merged_df = (
                merged_df if self.layout.sort_by else merged_df.hint("rebalance")
            )
            folders[-MERGE_WIDTH:] = [
                (
                    self._write(merged_df, across_files=True),
                    folders[-1][1] * MERGE_WIDTH,
                )
            ]
        self.publish(dict(folders), schema, batch_id)

    def publish(
        self,
        folders: dict[str, int],
        schema: StructType,
        batch_id: BatchId | None = None,
        lineage: str | None = None,
    ) -> None:
        """Commit `folders` as a new version. Raise `FileExistsError` if another writer has committed first."""
        applied = {
            **self.version.applied,
            **({batch_id.writer: batch_id.number} if batch_id else {}),
        }
        lineage = lineage or self.version.lineage
        version = TableVersion(
            self.version.number + 1,
            schema.jsonValue(),
            self.key,
            folders,
            applied,
            lineage,
        )
        if self.exists() and not self._version_file(self.version).exists():
            raise FileExistsError(f"Another writer has changed {self.location.path}")
        version_file = self._version_file(version).create_text(
            json.dumps(asdict(version))
        )
        self.version = version
        self._retire_own_unused()
        self._own[version_file.name] = version_file

    def _version_file(self, version: TableVersion) -> Location:
        """Locate a version file. Files are sharded 1,000 per directory, so finding the latest avoids a full listing."""
        return self._versions / "{:09d}/{:03d}.json".format(
            *divmod(version.number, 1000)
        )

    def _latest_version(self) -> TableVersion:
        for folder in (
            self._versions / name for name in reversed(self._versions.names())
        ):
            if version_files := [
                name for name in folder.names() if name.endswith(".json")
            ]:
                return TableVersion(
                    **json.loads((folder / version_files[-1]).read_text())
                )
        return TableVersion()

    def _write(self, df: DataFrame, across_files: bool) -> str:
        folder = self.location.new_child(FOLDER_PREFIX)
        folder.write(self.layout.arrange(df, across_files), *self.layout.partition_by)
        self._own[folder.name] = folder
        return folder.name

    def _is_empty(self, name: str, schema: StructType) -> bool:
        """Return whether the directory `name` contains no rows.

        Spark writes at most one file and no partitions for an empty DataFrame, so other cases need no scan.
        """
        folder = self.location / name
        entries = [entry for entry in folder.names() if not entry.startswith("_")]
        if self.layout.partition_by or len(entries) > 1:
            return not entries
        return self.spark.read.schema(schema).parquet(folder.path).isEmpty()

    def _retire_own_unused(self) -> None:
        now = time.monotonic()
        for name in self._own.keys() - self.version.folders.keys():
            self._retired.append((now, self._own.pop(name)))
        while self._retired and now - self._retired[0][0] >= READER_GRACE_SECONDS:
            self._retired.popleft()[1].remove()


def read_layers(
    spark: SparkSession,
    layers: list[list[str]],
    schema: StructType,
    key: Sequence[str],
    narrow: ScanFilter = lambda df: df,
) -> DataFrame:
    """Read and merge layers of Parquet directories, given oldest first, keeping the newest layer's row for each key.

    The base (oldest) layer is by far the largest, so it is only anti-joined against the keys of the delta
    layers. It is not shuffled as long as those keys are small enough to broadcast.
    """
    if not layers:
        return spark.createDataFrame([], schema).limit(0)
    base_df, *deltas = [
        narrow(spark.read.schema(schema).parquet(*layer)).select(*schema.names)
        for layer in layers
    ]
    if not deltas or not key:
        return reduce(DataFrame.union, deltas, base_df)
    changes_df = reduce(
        DataFrame.union,
        [df.withColumn("_layer", lit(index)) for index, df in enumerate(deltas)],
    )
    unchanged_df = skew_join(base_df, changes_df.select(*key), key, "left_anti")
    if len(deltas) > 1:
        latest_values = [
            max_by(name, "_layer").alias(name)
            for name in changes_df.columns
            if name not in key
        ]
        changes_df = changes_df.groupBy(*key).agg(*latest_values)
    return unchanged_df.union(changes_df.select(*schema.names))
