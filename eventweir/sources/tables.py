"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial writes to readers and loses data on failure. Instead,
every write goes to a new folder, and a small version file then lists the folders in the table:

    <table>/data/load=<id>/<date column>=<date>/part-*.parquet
    <table>/versions/<n>.json

A table supports one writer process at a time. This module never deletes data:
`maintenance.find_unreferenced_paths` lists the paths that storage-level cleanup may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from eventweir.sources.files import Folder

FOLDER_COLUMN = "_folder"

# Shuffle partitions per write, high enough that two dates rarely hash to the same partition.
_DATE_PARTITIONS = 200

# Writer progress committed atomically with the data, such as the last applied batch.
CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `changed` lists the folders whose rows were added or removed in this version."""

    number: int = 0
    schema: dict | None = None
    date_column: str | None = None
    folders: list[str] = field(default_factory=list)
    changed: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


def folder_date(folder: str) -> str:
    """Return the date of a partition folder as YYYY-MM-DD."""
    return folder.rpartition("=")[2]


class Table:
    """A versioned table at `path`, optionally partitioned by `date_column`."""

    def __init__(
        self, spark: SparkSession, path: str, date_column: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.data = Folder(spark, f"{path}/data")
        self.versions = Folder(spark, f"{path}/versions")
        self._known = TableVersion()
        self.date_column = date_column or self.current.date_column

    @property
    def current(self) -> TableVersion:
        """The latest version, found by searching forward from the cached one."""
        number = self._known.number or max(self.version_numbers(), default=0)
        while self.versions.exists(f"{number + 1}.json"):
            number += 1
        if number != self._known.number:
            self._known = self.version(number)
        return self._known

    def version_numbers(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self.versions.entries("")]

    def version(self, number: int) -> TableVersion:
        return TableVersion(**json.loads(self.versions.read_text(f"{number}.json")))

    @property
    def exists(self) -> bool:
        return self.current.number > 0

    def mark(self, key: str, default: Any = None) -> Any:
        return self.current.marks.get(key, default)

    def folders(self, dates: Collection[str] | None = None) -> list[str]:
        """Return the table's folders, optionally filtered by partition date."""
        folders = self.current.folders
        return (
            folders
            if dates is None
            else [f for f in folders if folder_date(f) in dates]
        )

    def dates_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition dates in `rows`."""
        dates = rows.select(col(self.date_column).cast("string")).distinct()
        return {date for (date,) in dates.collect()}

    def read(
        self, folders: Collection[str] | None = None, *, located: bool = False
    ) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame.

        If `located` is true, add a `FOLDER_COLUMN` column with each row's source folder.
        """
        version = self.current
        if version.schema is None:
            raise FileNotFoundError(f"the table {self.path} has not been written yet")
        columns = StructType.fromJson(version.schema).names
        schema = StructType.fromJson(version.schema).add("load", "string")
        paths = [
            f"{self.data.path}/{f}"
            for f in (version.folders if folders is None else folders)
        ]
        if paths:
            rows = (
                self.spark.read.schema(schema)
                .option("basePath", self.data.path)
                .parquet(*paths)
            )
        else:
            rows = self.spark.createDataFrame([], schema).limit(0)
        if located:
            partition_columns = (
                ["load", self.date_column] if self.date_column else ["load"]
            )
            path_segments = [
                concat(lit(f"{name}="), col(name).cast("string"))
                for name in partition_columns
            ]
            columns.append(concat_ws("/", *path_segments).alias(FOLDER_COLUMN))
        return rows.select(*columns)

    def changes(self, since_version: int) -> DataFrame:
        """Read the rows of all folders added or removed after `since_version`.

        For an append-only table, these are exactly the appended rows.
        """
        if since_version == 0:
            return self.read()
        version_numbers = range(since_version + 1, self.current.number + 1)
        return self.read(
            sorted(
                {f for number in version_numbers for f in self.version(number).changed}
            )
        )

    def append(
        self,
        rows: DataFrame,
        marks: CommitMetadata | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        self.replace([], rows, marks, arranged=arranged)

    def overwrite(self, rows: DataFrame, marks: CommitMetadata | None = None) -> None:
        self.replace(self.folders(), rows, marks)

    def replace(
        self,
        folders: Collection[str],
        rows: DataFrame,
        marks: CommitMetadata | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Atomically replace the given folders with `rows`.

        Adaptive query execution coalesces each date into a few files and splits skewed dates across tasks.
        Set `arranged` to skip that shuffle when the rows are already partitioned by date.
        """
        if (
            self.date_column
            and not arranged
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            rows = rows.hint("rebalance", _DATE_PARTITIONS, self.date_column)
        added_folders = self._write(rows)
        self._publish(
            folders,
            added_folders,
            [*folders, *added_folders],
            rows.schema.jsonValue(),
            marks,
        )

    def rearrange(self, folders: Collection[str], rows: DataFrame) -> None:
        """Rewrite folders with the same rows, one file per task and date, without recording a data change."""
        self._publish(folders, self._write(rows), [], self.current.schema)

    def set_marks(self, marks: CommitMetadata) -> None:
        self._publish([], [], [], self.current.schema, marks)

    def forget(self, folders: Collection[str]) -> None:
        """Remove folders from the table without recording a data change, so derived data is retained."""
        self._publish(folders, [], [], self.current.schema)

    def _write(self, rows: DataFrame) -> list[str]:
        load_folder = f"{load_prefix(self.current.number + 1)}-{uuid.uuid4().hex[:12]}"
        if self.date_column:
            # Sort by the first timestamp column to enable data skipping on time filters.
            timestamp_columns = [
                name for name, dtype in rows.dtypes if dtype == "timestamp"
            ]
            rows = rows.sortWithinPartitions(self.date_column, *timestamp_columns[:1])
        rows.write.parquet(
            f"{self.data.path}/{load_folder}", partitionBy=self.date_column
        )
        return self.folders_of(load_folder)

    def folders_of(self, load_folder: str) -> list[str]:
        if not self.date_column:
            return [load_folder]
        return [f"{load_folder}/{date}" for date in self.data.entries(load_folder)]

    def _publish(
        self,
        removed_folders: Collection[str],
        added_folders: list[str],
        changed_folders: list[str],
        schema: dict,
        marks: CommitMetadata | None = None,
    ) -> None:
        base_version, removed_folders = self.current, set(removed_folders)
        if not removed_folders.issubset(base_version.folders):
            raise RuntimeError(f"the table {self.path} was changed by another writer")
        new_version = TableVersion(
            number=base_version.number + 1,
            schema=schema,
            date_column=self.date_column,
            folders=[f for f in base_version.folders if f not in removed_folders]
            + added_folders,
            changed=changed_folders,
            marks={**base_version.marks, **(marks or {})},
        )
        self.versions.publish_text(
            f"{new_version.number}.json", json.dumps(asdict(new_version))
        )
        self._known = new_version


def load_prefix(version: int) -> str:
    return f"load=v{version:010d}"
