"""The data lake: one flat Parquet row per posting and snapshot."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.functions.paths import day_of_path
from jobmart.functions.text import parse_integer
from jobmart.operators.snapshots import get_latest_snapshot_per_day, collect_snapshots
from jobmart.runtime import create_local_df
from jobmart.schemas import (
    DAY_KEY_SCHEMA,
    LAKE_SCHEMA,
    LAKE_ROW_SCHEMA,
    STRING,
    TABLE_SCHEMAS,
    concat_schemas,
)
from jobmart.sources.documents import DocumentTable
from jobmart.sources.files import list_directory, exists

_DATED_ROW_SCHEMA = concat_schemas(LAKE_ROW_SCHEMA, DAY_KEY_SCHEMA)
_DATE_PARTITION_PREFIX = "/snapshot_date="


class Lake(DocumentTable):
    """The lake table written by this library, partitioned by snapshot date and hour and bucketed by document.

    In addition to the posting columns, each row records its ``source`` raw document,
    so reprocessing a document replaces only that document's rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, documents_per_bucket: int = 1_024
    ):
        super().__init__(
            spark, root, LAKE_SCHEMA, documents_per_bucket=documents_per_bucket
        )

    def read_newest(self, day: date | None = None) -> DataFrame:
        """Read the latest non-empty snapshot, optionally within ``day``, without scanning older ones."""
        snapshot_dfs = (
            self.read([s]) for s in reversed(self.snapshots()) if day in (None, s.day)
        )
        return next((df for df in snapshot_dfs if not df.isEmpty()), self.read([]))

    def read_daily(self) -> DataFrame:
        """Read each day's latest non-empty snapshot, scanning an earlier one only if the later ones are empty."""
        selected, remaining = [], self.snapshots()
        while candidates := get_latest_snapshot_per_day(remaining):
            selected += collect_snapshots(self.read(candidates))
            resolved_days, checked = {snapshot.day for snapshot in selected}, set(
                candidates
            )
            remaining = [
                snapshot
                for snapshot in remaining
                if snapshot.day not in resolved_days and snapshot not in checked
            ]
        return self.read(selected)


class LakeFileSource(Protocol):
    """A file-level view of a lake, from which the mart job selects one snapshot per day."""

    def listing(self) -> DataFrame:
        """Return the ``path`` and ``modified_at`` of each lake file."""

    def rows(self, paths: Mapping[date, str]) -> DataFrame:
        """Read one path per day, adding the day as ``snapshot_date``."""


@dataclass(frozen=True)
class DirectoryLakeSource:
    """A source for the Parquet files under a directory, in either the partitioned or the dated-file layout.

    If the directory is a ``Lake`` or one of its partitions, the manifest is used instead of a file listing.
    A snapshot's modification time is then that of its last data change, which compaction does not affect.
    """

    spark: SparkSession
    folder: str

    def listing(self) -> DataFrame:
        head = self._lake.log.head()
        directory = self.folder.rstrip("/")
        published = (
            (self._lake.folder(snapshot), head.snapshots[snapshot].changed_at)
            for snapshot in head.published()
        )
        manifest_entries = [
            (f"{path}/part-*.parquet", changed_at)
            for path, changed_at in published
            if f"{path}/".startswith(f"{directory}/")
        ]
        manifest_df = create_local_df(
            self.spark, manifest_entries, TABLE_SCHEMAS["lake_files"]
        )
        candidate_paths = (
            [f"{directory}/{name}" for name in list_directory(self.spark, directory)]
            if head.number
            else [directory]
        )
        unmanaged_paths = [
            path
            for path in candidate_paths
            if exists(self.spark, path)
            and not (head.number and _DATE_PARTITION_PREFIX in path)
        ]
        if not unmanaged_paths:
            return manifest_df
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return manifest_df.union(
            reader.load(unmanaged_paths).select("path", "modificationTime")
        )

    def rows(self, paths: Mapping[date, str]) -> DataFrame:
        """Read one path per day, combining days that share a schema into a single scan."""
        lake = self._lake
        paths_by_schema = defaultdict(list)
        managed_snapshots = [
            snapshot
            for snapshot in lake.log.head().published()
            if paths.get(snapshot.day) == lake.folder(snapshot)
        ]
        for path in set(paths.values()).difference(map(lake.folder, managed_snapshots)):
            # Snapshot directories use the lake schema; dated files come from other tools, so their types may differ.
            paths_by_schema[
                (
                    self.spark.read.parquet(path).schema
                    if path.endswith(".parquet")
                    else LAKE_ROW_SCHEMA
                )
            ].append(path)
        lake_schema_paths = paths_by_schema.pop(LAKE_ROW_SCHEMA, [])
        lake_df = lake.read(
            managed_snapshots,
            lambda base, managed_paths: self._conformed(
                LAKE_ROW_SCHEMA, managed_paths + lake_schema_paths * (base == lake.root)
            ),
        )
        return reduce(
            DataFrame.unionByName,
            (self._conformed(*group) for group in paths_by_schema.items()),
            lake_df,
        )

    @cached_property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.folder.partition(_DATE_PARTITION_PREFIX)[0])

    def _conformed(self, schema: StructType, paths: list[str]) -> DataFrame:
        """Read snapshots and cast them to the lake schema. Files from other tools may store numbers as strings."""
        if not paths:
            return create_local_df(self.spark, [], _DATED_ROW_SCHEMA)
        source_df = self.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )
        casts = {}
        for target_field in LAKE_ROW_SCHEMA:
            if schema[target_field.name].dataType != target_field.dataType:
                string_col = F.col(target_field.name).cast("string")
                is_string = target_field.dataType == STRING
                casts[target_field.name] = (
                    string_col
                    if is_string
                    else parse_integer(string_col, target_field.dataType)
                )
        snapshot_date = day_of_path("_metadata.file_path")
        return source_df.withColumns({**casts, "snapshot_date": snapshot_date}).select(
            *_DATED_ROW_SCHEMA.names
        )


@dataclass(frozen=True)
class ArchiveLakeSource:
    """A source for a lake archived as two tables: a file listing, and postings with their ``file_path``."""

    files: DataFrame
    postings: DataFrame

    def listing(self) -> DataFrame:
        return self.files

    def rows(self, paths: Mapping[date, str]) -> DataFrame:
        selected_df = self.postings.where(F.col("file_path").isin(list(paths.values())))
        return selected_df.withColumn("snapshot_date", day_of_path("file_path")).select(
            *_DATED_ROW_SCHEMA.names
        )
