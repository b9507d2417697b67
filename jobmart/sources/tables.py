"""Readers for input tables stored in a single directory, each as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.schemas import TABLE_SCHEMAS
from jobmart.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return read_with_table_schema(spark, name, table_path(data_dir, name))


def read_with_table_schema(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read plain or versioned Parquet data at ``path`` using the schema of table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        files.get_published_path(spark, path) or path
    )


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``lake_postings`` table, the input to most queries."""
    return read_table(spark, data_dir, "lake_postings")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``user_profiles`` table."""
    return read_table(spark, data_dir, "user_profiles")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    return files.stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], max_files_per_batch
    )
