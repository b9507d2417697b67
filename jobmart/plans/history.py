"""Queries for posting lifecycles and change history."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.jobs import state
from jobmart.operators import history, reposts
from jobmart.runtime import allocate_shared_dir
from jobmart.sources.files import replace_table
from jobmart.sources.tables import read_lake, read_table


def posting_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the current state of each posting from the lake, then upsert the new raw snapshots."""
    state_root = output_dir or allocate_shared_dir(spark, "posting-state")
    state.upsert_lake_rows(read_lake(spark, data_dir), state_root)
    state.upsert_uploads(read_table(spark, data_dir, "raw_snapshots"), state_root)
    return state.read_current_postings(spark, state_root)


def posting_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each posting with its validity period (SCD Type 2)."""
    versions = history.build_posting_history(read_lake(spark, data_dir))
    return replace_table(
        versions, output_dir or allocate_shared_dir(spark, "posting-history")
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full snapshots into a change feed of added, returned, edited and removed postings."""
    return history.snapshot_changes(read_lake(spark, data_dir))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each posting was last seen and whether it closed early."""
    return history.posting_lifetimes(read_lake(spark, data_dir))


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in hours between publication and lake ingestion for each day's new postings."""
    return history.collection_lag(read_lake(spark, data_dir))


def trending_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten postings per day by day-over-day increase in views."""
    return history.trending_postings(read_lake(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postings that advertise the same vacancy under different ids."""
    return reposts.repost_groups(read_lake(spark, data_dir))
