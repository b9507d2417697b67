"""Hadoop file system utilities, and Parquet tables that can be overwritten idempotently."""

import hashlib
import threading
import time
from collections.abc import Collection, Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart.runtime import create_local_df, resolve, session_defaults

# Let each task keep writers open for up to a month of partitions, which avoids sorting its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Disable file splitting, and set the open cost high enough that each file gets its own task.
_WHOLE_FILE_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_SLOT, _VERSION = "slot-", "_VERSION_"
# Check-then-create is not atomic on the local file system, so serialize it across threads.
_PATH_CREATION_LOCK = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.create(hadoop_path, True).close()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_data_files(
    spark: SparkSession, base: str, folders: Collection[str]
) -> Iterator[str]:
    """Recursively yield the files in ``key=value`` partition directories. All paths are relative to ``base``."""
    for folder in folders:
        for name in list_directory(spark, f"{base}/{folder}"):
            yield from (
                list_data_files(spark, base, [f"{folder}/{name}"])
                if "=" in name
                else [f"{folder}/{name}"]
            )


def age(spark: SparkSession, path: str) -> float:
    """Return the seconds since a file was last modified, or 0 if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    statuses = file_system.globStatus(hadoop_path)
    return time.time() - statuses[0].getModificationTime() / 1_000 if statuses else 0.0


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if the path does not exist, and return whether it was created."""
    file_system, hadoop_path = resolve(spark, path)
    with _PATH_CREATION_LOCK:
        try:
            return file_system.createNewFile(hadoop_path)
        except Py4JJavaError:
            if file_system.exists(hadoop_path):
                return False
            raise


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file or directory if ``new_path`` does not exist, and return whether it was renamed."""
    (file_system, source), (_, target) = resolve(spark, path), resolve(spark, new_path)
    with _PATH_CREATION_LOCK:
        if file_system.exists(target):
            return False
        file_system.mkdirs(target.getParent())
        if not file_system.rename(source, target):
            raise OSError(f"Could not move {path} to {new_path}")
        return True


def move_contents(
    spark: SparkSession,
    source: str,
    target: str,
    left: Collection[str] = (),
    below: str = "",
) -> None:
    """Move the contents of ``source`` into ``target``, excluding the relative paths in ``left``.

    Directories with the same name are merged and nothing is overwritten, so an interrupted move is safe to retry.
    """
    for name in list_directory(spark, f"{source}/{below}"):
        path = below + name
        if path not in left and not rename_if_absent(
            spark, f"{source}/{path}", f"{target}/{path}"
        ):
            move_contents(spark, source, target, left, f"{path}/")


def read_partitioned_paths(
    spark: SparkSession,
    base: str,
    paths: list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the given paths of the partitioned table at ``base``; return an empty DataFrame if there are none."""
    if not paths:
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .format(file_format)
        .option("basePath", base)
        .load(paths)
    )


def create_whole_file_session(spark: SparkSession) -> SparkSession:
    """Clone the session to read one whole file per task, so that copies keep files intact without a shuffle."""
    session = spark.newSession()
    for name, value in (
        _CONCURRENT_WRITERS_CONF | spark.conf.getAll | _WHOLE_FILE_READ_CONF
    ).items():
        if session.conf.isModifiable(name) or session.conf.get(name, None) is None:
            session.conf.set(name, value)
    return session


def _find_any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the name of one data file in a directory, if any. File names are unique to each write."""
    file_system, hadoop_path = resolve(spark, f"{folder}/part-*")
    statuses = file_system.globStatus(hadoop_path)
    return statuses[0].getPath().getName() if statuses else None


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema; return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under a path as a stream, including late-arriving files of any age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    # The file source accepts only directories and globs, so express a single file as a glob.
    folder, _, name = path.rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def _list_committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    markers = (
        marker.rpartition(f"/{_VERSION}")
        for marker in matching(spark, f"{root}/{_SLOT}*/{_VERSION}*")
    )
    return {int(version): folder for folder, _, version in markers}


class VersionStore:
    """Stores numbered versions of a dataset, rotating through a fixed number of directories.

    A new version overwrites the oldest and is committed only once its marker file exists, so a failure
    at any point leaves the last committed version intact. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, slots: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.slots = slots

    def latest(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(_list_committed_versions(self.spark, self.root), default=0)

    def folder(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self.root}/{_SLOT}{version % self.slots}"

    def add(self, rows: DataFrame, *partition_by: str) -> str:
        """Write the next version as Parquet, commit it and return its directory."""
        version = self.latest() + 1
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.folder(version))
        touch(self.spark, f"{self.folder(version)}/{_VERSION}{version}")
        return self.folder(version)


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Publish ``rows`` as the next full version of a table, and return them read back from storage.

    If the write fails, ``read_published`` still returns the previous version. Raise ``FileExistsError`` if the
    path contains anything other than a versioned table, so that a mistyped path cannot hide existing data.
    """
    spark = rows.sparkSession
    has_unrelated_files = any(
        not child.rpartition("/")[2].startswith(_SLOT)
        for child in matching(spark, f"{path}/*")
    )
    if has_unrelated_files or exists(spark, path) and not is_directory(spark, path):
        raise FileExistsError(
            f"{path} holds files that are not part of the table to be replaced"
        )
    folder = VersionStore(spark, path).add(rows, *partition_by)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def get_published_path(spark: SparkSession, path: str) -> str | None:
    """Return the Parquet directory of the current version written by ``replace_table``, or None if there is none."""
    versions = _list_committed_versions(spark, path.rstrip("/"))
    return versions[max(versions)] if versions else None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table, falling back to plain Parquet if the path is unversioned."""
    return spark.read.parquet(get_published_path(spark, path) or path)


class PartitionedTable:
    """A Hive-style (``key=value``) partitioned table that supports partition-level overwrites.

    A partition is identified by the tuple of its key values. The keys are days and hours, so the number
    of partitions is bounded by the date range regardless of row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        file_format: str = "parquet",
        **write_options: str,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.file_format = file_format
        self.write_options = write_options

    def folder(self, partition: Sequence) -> str:
        """Return the directory of a partition."""
        segments = (
            f"{key}={value}" for key, value in zip(self.keys, partition, strict=True)
        )
        return "/".join([self.root, *segments])

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the key values of all stored partitions as strings, including empty partitions."""
        folders = matching(self.spark, self.folder(["*"] * len(self.keys)))
        partition_segments = (
            folder.split("/")[-len(self.keys) :] for folder in folders
        )
        return [
            tuple(segment.partition("=")[2] for segment in segments)
            for segments in partition_segments
        ]

    def stored_folders(
        self, partitions: Collection[Sequence] | None = None
    ) -> list[str]:
        """Return the directories of the given partitions, or the table root, omitting any that do not exist."""
        candidate_dirs = (
            [self.root] if partitions is None else map(self.folder, partitions)
        )
        return [folder for folder in candidate_dirs if exists(self.spark, folder)]

    def read(self, partitions: Collection[Sequence] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        rows = read_partitioned_paths(
            self.spark,
            self.root,
            self.stored_folders(partitions),
            self.schema,
            self.file_format,
        )
        return rows.select(*self.schema.names)

    def replace(self, rows: DataFrame, partitions: Collection[Sequence]) -> None:
        """Overwrite the given partitions with ``rows``, leaving all others unchanged.

        Dynamic partition overwrite stages the files and swaps each directory in after the whole job
        succeeds. It skips partitions that receive no rows, so those are then overwritten with a
        zero-row file to clear stale data.
        """
        if not partitions:
            return
        rows = rows.select(*self.schema.names)
        old_files = [
            (partition, _find_any_data_file(self.spark, self.folder(partition)))
            for partition in partitions
        ]
        self._write(rows, "overwrite")
        for partition, old_file in old_files:
            if _find_any_data_file(self.spark, self.folder(partition)) == old_file:
                self.write_empty(partition)

    def write_empty(self, partition: Sequence) -> None:
        """Overwrite a partition with a single zero-row file."""
        empty_df = create_local_df(self.spark, [], self.schema).drop(*self.keys)
        empty_df.write.mode("overwrite").format(self.file_format).save(
            self.folder(partition)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows, rebalancing them first to produce well-sized files."""
        self.add_files(self.clustered(rows))

    def add_files(self, rows: DataFrame) -> None:
        """Append rows without repartitioning, writing one file per task and table partition."""
        self._write(rows.select(*self.schema.names), "append")

    def mark_built(self, partition: Sequence, origin: str) -> None:
        """Write a marker recording the input a partition was built from. Overwriting the partition removes it."""
        touch(self.spark, self._marker(partition, origin))

    def is_built(self, partition: Sequence, origin: str) -> bool:
        """Return whether a partition is marked as fully built from ``origin``."""
        return exists(self.spark, self._marker(partition, origin))

    def _marker(self, partition: Sequence, origin: str) -> str:
        return f"{self.folder(partition)}/_BUILT_FROM_{hashlib.sha256(origin.encode()).hexdigest()[:32]}"

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition key to produce well-sized files; large partitions are split."""
        return rows.hint("rebalance", *map(F.col, self.keys))

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.mode(mode).options(
            partitionOverwriteMode="dynamic", **self.write_options
        )
        with session_defaults(self.spark, _CONCURRENT_WRITERS_CONF):
            writer.format(self.file_format).partitionBy(*self.keys).save(self.root)
