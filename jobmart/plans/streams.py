"""Streaming jobs that each run until all available input has been processed.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from jobmart.jobs.scheduled import Layers
from jobmart.runtime import allocate_shared_dir
from jobmart.sources.files import replace_table
from jobmart.sources.lake import Lake
from jobmart.sources.mart import Mart
from jobmart.sources.tables import read_lake, read_profiles, stream_table, table_path
from jobmart.streaming.collection import (
    StreamingPipeline,
    RunCollector,
    start_lake_updates,
)
from jobmart.streaming.collector import NewPostingDetector, PageHealthMonitor
from jobmart.streaming.layers import LakeUpdater, start_mart_updates
from jobmart.streaming.postings import ViewGrowthTracker, JobAlerts, JobTrend


def stream_raw_to_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw uploads into the lake, and return each row's source path and key columns."""
    root = output_dir or allocate_shared_dir(spark, "streamed-lake")
    updater = LakeUpdater(spark, f"{root}/lake", f"{root}/lake-state")
    updater.start(stream_table(spark, data_dir, "raw_snapshots")).awaitTermination()
    return updater.lake.read().selectExpr(
        "source AS path",
        "snapshot_date",
        "snapshot_hour",
        "id",
        "title",
        "company_name",
        "location_name",
        "read_cnt",
    )


def stream_collect_to_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write runs as raw JSON as their pages arrive, sync the lake, and return its key columns."""
    root = output_dir or allocate_shared_dir(spark, "streamed-collection")
    collector = RunCollector(spark, f"{root}/raw", f"{root}/collector-state")
    collector.start(stream_table(spark, data_dir, "api_pages")).awaitTermination()
    replace_table(collector.failed_runs(), f"{root}/failed-runs")
    start_lake_updates(
        spark, f"{root}/raw", f"{root}/lake", f"{root}/lake-checkpoint"
    ).awaitTermination()
    output_columns = (
        "snapshot_date",
        "snapshot_hour",
        "id",
        "title",
        "company_name",
        "location_name",
        "read_cnt",
    )
    return (
        Lake(spark, f"{root}/lake")
        .read()
        .selectExpr("try_cast(source AS bigint) AS run_id", *output_columns)
    )


def stream_collect_to_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream API pages through the raw, lake and mart layers in a single job, and return the mart."""
    root = output_dir or allocate_shared_dir(spark, "streamed-chain")
    pipeline = StreamingPipeline(spark, Layers.under(root), f"{root}/chain-state")
    pipeline.start(stream_table(spark, data_dir, "api_pages")).awaitTermination()
    replace_table(pipeline.collector.failed_runs(), f"{root}/failed-runs")
    return pipeline.read_mart()


def stream_lake_to_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync each daily mart partition with that day's latest lake snapshot, and return the mart."""
    root = output_dir or allocate_shared_dir(spark, "streamed-mart")
    lake_path = table_path(data_dir, "lake_postings")
    start_mart_updates(
        spark, lake_path, f"{root}/mart", f"{root}/mart-checkpoint"
    ).awaitTermination()
    return Mart(spark, f"{root}/mart").read()


def stream_page_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the collector's requests, errors and postings per minute."""
    monitor = PageHealthMonitor(
        spark, output_dir or allocate_shared_dir(spark, "page-health")
    )
    monitor.start(stream_table(spark, data_dir, "api_pages")).awaitTermination()
    return monitor.read()


def stream_new_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect postings that have never appeared in the lake as soon as they are fetched."""
    detector = NewPostingDetector(
        spark, output_dir or allocate_shared_dir(spark, "new-postings")
    )
    detector.start(
        stream_table(spark, data_dir, "api_pages"), read_lake(spark, data_dir)
    ).awaitTermination()
    return detector.read()


def stream_job_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a daily digest of new and closing postings for each job seeker, without duplicate alerts."""
    alerts = JobAlerts(
        spark,
        output_dir or allocate_shared_dir(spark, "job-alerts"),
        read_profiles(spark, data_dir),
    )
    alerts.start(stream_table(spark, data_dir, "lake_postings")).awaitTermination()
    return alerts.read()


def stream_counter_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accumulate each posting's view count growth between snapshots."""
    tracker = ViewGrowthTracker(
        spark, output_dir or allocate_shared_dir(spark, "counter-growth")
    )
    tracker.start(stream_table(spark, data_dir, "lake_postings")).awaitTermination()
    return tracker.read()


def stream_job_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the postings per job and skill over sliding three-day windows."""
    trend = JobTrend(spark, output_dir or allocate_shared_dir(spark, "job-trend"))
    trend.start(stream_table(spark, data_dir, "lake_postings")).awaitTermination()
    return trend.read()
