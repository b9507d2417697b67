"""Publish the serving tables for dashboards and feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.mart import build_snapshot_listing
from jobmart.operators.matching import personal_feed
from jobmart.operators.panels import build_dashboard_panels
from jobmart.operators.personal_panels import personal_panels
from jobmart.operators.sketches import JOB_SKETCH_SCHEMA, build_daily_job_sketches
from jobmart.operators.snapshots import collect_snapshot_dates, get_latest_snapshot
from jobmart.runtime import create_local_df
from jobmart.schemas import DAY_KEY_SCHEMA, TABLE_SCHEMAS
from jobmart.sources.files import PartitionedTable, read_published, replace_table


def publish_dashboard(
    lake_df: DataFrame, path: str, day: date | None = None
) -> DataFrame:
    """Overwrite all panels using the latest snapshot of ``day`` (by default, the most recent day).

    The output is partitioned by panel and sorted by job, so single-job lookups scan little data.
    If ``day`` has no snapshot, raises ``LookupError`` and leaves the published panels unchanged.
    """
    snapshot = get_latest_snapshot(lake_df, day)
    if day and not snapshot:
        raise LookupError(f"The lake has no snapshot of {day}")
    panels = build_dashboard_panels(build_snapshot_listing(lake_df, snapshot))
    sorted_panels = panels.hint("rebalance", "panel", "job").sortWithinPartitions(
        "panel", "job"
    )
    return replace_table(sorted_panels, path, "panel")


def read_job_panels(spark: SparkSession, path: str, job: str) -> DataFrame:
    """Read the published panels for one job."""
    return read_published(spark, path).where(F.col("job") == job)


def publish_personal_panels(
    lake_df: DataFrame, profiles: DataFrame, path: str
) -> DataFrame:
    """Overwrite all personal panels. Files are sorted by user, so single-user lookups scan little data."""
    panels = personal_panels(lake_df, profiles)
    return replace_table(
        panels.hint("rebalance", "user_id").sortWithinPartitions("user_id"), path
    )


def read_user_panels(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """Read the published panels for one user."""
    return read_published(spark, path).where(F.col("user_id") == user_id)


def build_panels_for_input(
    lake_df: DataFrame,
    job: str | None = None,
    region: str | None = None,
    years_experience: int | None = None,
    education_level: int | None = None,
) -> DataFrame:
    """Build all panels for an ad hoc profile. Every profile field is optional."""
    profile = (0, job, None, region, years_experience, education_level)
    return personal_panels(
        lake_df,
        create_local_df(
            lake_df.sparkSession, [profile], TABLE_SCHEMAS["user_profiles"]
        ),
    ).drop("user_id")


def publish_feeds(lake_df: DataFrame, profiles: DataFrame, path: str) -> DataFrame:
    """Overwrite every user's feeds using the latest snapshot."""
    return replace_table(personal_feed(lake_df, profiles), path)


def publish_job_sketches(lake_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the job sketch partitions for the dates in ``lake_df`` and return the full table."""
    table = PartitionedTable(
        lake_df.sparkSession, root, JOB_SKETCH_SCHEMA, DAY_KEY_SCHEMA.names
    )
    partitions = [(day,) for day in collect_snapshot_dates(lake_df)]
    table.replace(table.clustered(build_daily_job_sketches(lake_df)), partitions)
    return table.read()
