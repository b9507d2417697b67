"""Spark runtime helpers for shared storage, lineage truncation and bounded collects."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row limit for collecting lists of days or snapshots to the driver: ten years of hourly snapshots.
MAX_CALENDAR_ROWS = 10 * 366 * 24

REPARTITION_INPUT_CONF = "spark.jobmart.spreadInput"

_MAX_CONCURRENT_JOBS = 8
# Directories allocated by this run. These are the only ones it may delete.
_owned_dirs: set[str] = set()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, where all tasks see one disk, may fall back to a temporary folder.
    """
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="jobmart-"))
    return context.getCheckpointDir()


def allocate_unique_dir(parent: str, prefix: str) -> str:
    """Return a unique directory path under ``parent`` and register it as owned by this run."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_dirs.add(path)
    return path


def allocate_shared_dir(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique directory path in shared storage."""
    return allocate_unique_dir(f"{get_shared_dir(spark)}/jobmart", prefix)


def remove_owned_dir(spark: SparkSession, path: str) -> bool:
    """Delete a directory only if this run got it from ``allocate_unique_dir``, and return whether it did."""
    if path not in _owned_dirs:
        return False
    file_system, hadoop_path = resolve(spark, path)
    file_system.delete(hadoop_path, True)
    _owned_dirs.discard(path)
    return True


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss.

    Writing Parquet gives Spark accurate size statistics for join planning and enables column
    pruning. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = allocate_shared_dir(spark, "intermediate")
    rows.write.parquet(path)
    file_system, hadoop_path = resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def collect_bounded(rows: DataFrame, limit: int = MAX_CALENDAR_ROWS) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} rows of {rows.columns}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def maybe_repartition(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if ``REPARTITION_INPUT_CONF`` is enabled.

    This helps when tables have fewer files than the cluster has cores. Partitioning is round-robin
    rather than by key, so hot keys cause no skew.
    """
    spark = rows.sparkSession
    return (
        rows.repartition(get_shuffle_partitions(spark))
        if spark.conf.get(REPARTITION_INPUT_CONF, "false") == "true"
        else rows
    )


def splittable(summary: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys so that Spark can split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    and an aggregate already partitioned by the join keys is not reshuffled. ``coalesce`` discards
    the known output partitioning without moving any data.
    """
    return summary.coalesce(get_shuffle_partitions(summary.sparkSession))


def run_concurrently[T, R](
    spark: SparkSession,
    job: Callable[[T], R],
    arguments: Iterable[T],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Run a Spark job per argument in a thread pool, since a single job would underutilize the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    originals = {
        name: original
        for name, value in settings.items()
        if (original := spark.conf.get(name, None)) != value
    }
    for name in originals:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, original in originals.items():
            if original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply only the settings that the session has not already set."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, missing_settings):
        yield


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
