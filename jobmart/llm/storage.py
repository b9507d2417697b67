"""Shared storage helpers for the corpus operators: task output files, scratch tables and per-worker caching."""

import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from jobmart import runtime

runtime.register_pickle_by_value(__name__)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that Spark and Python tasks resolve it to the same location."""
    file_system, hadoop_path = runtime.resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system for a qualified path, and the path within that file system."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def create(path: str) -> pyarrow.NativeFile:
    """Open an uncompressed output stream to a new file, creating parent directories as needed."""
    file_system, fs_path = resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(fs_path, compression=None)


def task_attempt_filename() -> str:
    """Return a file name unique to this task attempt, so retries and speculative attempts never overwrite it."""
    return f"{TaskContext.get().partitionId():06}-{uuid.uuid4().hex[:16]}"


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    temp_dir = runtime.allocate_shared_dir(spark, purpose)
    file_system, hadoop_path = runtime.resolve(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that checkpoints a DataFrame to Parquet in shared storage. The tables are deleted on exit.

    Each step's shuffle files are cleaned up as soon as it finishes, since later steps read its table instead.
    """
    scratch_dir = runtime.allocate_shared_dir(spark, "scratch")
    table_ids = itertools.count()

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with runtime.session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            yield checkpoint
    finally:
        file_system, hadoop_path = runtime.resolve(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so they must be bounded in size (a vocabulary, for example).
    """
    broadcast_cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = factory(
                *broadcast_cache.value["arguments"]
            )
        return broadcast_cache.value["built"]

    return get_or_create
