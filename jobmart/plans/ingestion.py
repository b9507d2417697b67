"""Ingestion pipelines that collect postings and load them through the raw, lake and mart layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.payloads import count_postings
from jobmart.jobs import collect, scheduled
from jobmart.jobs import lake as lake_job
from jobmart.jobs import mart as mart_job
from jobmart.operators.pages import parse_pages
from jobmart.operators.snapshots import collect_snapshots
from jobmart.runtime import create_local_df, allocate_shared_dir
from jobmart.schemas import SNAPSHOT_KEY_SCHEMA
from jobmart.sources.api import RecordedTransport, read_searches
from jobmart.sources.catalog import run_sql
from jobmart.sources.lake import Lake, ArchiveLakeSource
from jobmart.sources.mart import Mart
from jobmart.sources.star import StarMart
from jobmart.sources.tables import read_lake, read_table

# The first day on which the mart job was scheduled.
SCHEDULE_START = date(2025, 3, 11)

HIRING_BY_EMPLOYMENT_TYPE_SQL = """
    SELECT snapshot_date,
           job_type_name,
           sum(mart_rows) AS mart_rows,
           count(DISTINCT id) AS postings,
           count(DISTINCT company_name) AS companies,
           min(deadline) AS first_deadline
    FROM (SELECT snapshot_date, job_type_name, id, company_name,
                 count(*) AS mart_rows, min(expiration_date) AS deadline
          FROM mart
          GROUP BY ALL)
    GROUP BY ALL
"""


def _resolve_layers(spark: SparkSession, output_dir: str | None) -> scheduled.Layers:
    return scheduled.Layers.under(output_dir or allocate_shared_dir(spark, "layers"))


def _load_archive(spark: SparkSession, data_dir: str) -> ArchiveLakeSource:
    return ArchiveLakeSource(
        read_table(spark, data_dir, "lake_files"), read_lake(spark, data_dir)
    )


def paged_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged search with the collector's pagination, returning one row per request."""
    api_pages = read_table(spark, data_dir, "api_pages")
    responses = read_searches(
        api_pages.select("run_id").distinct(), RecordedTransport(api_pages)
    )
    return parse_pages(responses).select(
        "run_id", "page", "total", "status", count_postings("jobs").alias("postings")
    )


def collect_raw_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each successful collector run as raw JSON, and return a report covering all runs."""
    raw_root = _resolve_layers(spark, output_dir).raw
    collected_runs = collect.store_runs(
        read_table(spark, data_dir, "api_pages"), raw_root
    )
    return collect.build_collection_report(collected_runs, raw_root)


def raw_to_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the IT postings of the uploaded raw documents into the lake, and read it back."""
    root = output_dir or allocate_shared_dir(spark, "layers")
    layers = _resolve_layers(spark, root)
    uploads = read_table(spark, data_dir, "raw_snapshots")
    snapshots = lake_job.load_uploads(
        uploads, f"{root}/documents", layers.lake, f"{root}/rejected"
    )
    return Lake(spark, layers.lake).read(snapshots).drop("source")


def lake_to_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each day's mart from that day's most recently written lake file, and read it back."""
    mart_root = _resolve_layers(spark, output_dir).mart
    days = mart_job.refresh_all_days(_load_archive(spark, data_dir), mart_root)
    return Mart(spark, mart_root).read_days(days)


def collect_to_lake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load logged API pages through the raw layer into the lake, and read it back."""
    layers = _resolve_layers(spark, output_dir)
    snapshots = scheduled.catch_up_lake(
        read_table(spark, data_dir, "api_pages"), layers
    )
    return Lake(spark, layers.lake).read(snapshots).drop("source")


def collect_to_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load logged API pages through all three layers, and count mart rows and postings per day and job name."""
    layers = _resolve_layers(spark, output_dir)
    mart_snapshots = scheduled.catch_up_all(
        read_table(spark, data_dir, "api_pages"), layers
    )
    mart_df = Mart(spark, layers.mart).read_days(
        [snapshot.day for snapshot in mart_snapshots]
    )
    return (
        mart_df.join(
            create_local_df(spark, mart_snapshots, SNAPSHOT_KEY_SCHEMA), "snapshot_date"
        )
        .groupBy("snapshot_date", "job_name", "snapshot_hour")
        .agg(F.count("*").alias("mart_rows"), F.count_distinct("id").alias("postings"))
    )


def mart_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the mart for every day since ``SCHEDULE_START``, and return a per-day report."""
    mart_root = _resolve_layers(spark, output_dir).mart
    return mart_job.backfill(
        spark, _load_archive(spark, data_dir), mart_root, SCHEDULE_START
    )


def mart_keep_incomplete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a mart that retains postings with a null list column, and read back the exploded list columns."""
    lake = read_lake(spark, data_dir)
    mart_df = mart_job.refresh_with_incomplete_postings(
        lake, output_dir or allocate_shared_dir(spark, "full-mart")
    )
    return mart_df.select(
        "snapshot_date", "id", "keyword", "job_name", "location_name", "incomplete"
    )


def mart_sql_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = HIRING_BY_EMPLOYMENT_TYPE_SQL,
) -> DataFrame:
    """Write the lake and mart, then run ``sql`` against them. The default query reports hiring by employment type."""
    layers = _resolve_layers(spark, output_dir)
    lake_df = read_lake(spark, data_dir).withColumnRenamed("file_path", "source")
    snapshots = collect_snapshots(lake_df)
    lake = Lake(spark, layers.lake)
    lake.publish(lake_df, snapshots)
    mart_job.refresh_from_lake(lake, snapshots, layers.mart)
    return run_sql(spark, sql, layers.lake, layers.mart)


def mart_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart as a star schema with keyword, job and location dimensions, and return denormalized postings."""
    mart = StarMart(spark, output_dir or allocate_shared_dir(spark, "star-mart"))
    mart.load(read_lake(spark, data_dir))
    fact_columns = (
        "snapshot_date",
        "id",
        "title",
        "company_name",
        "expiration_date",
        "read_cnt",
        "apply_cnt",
    )
    return mart.postings().select(*fact_columns, "keywords", "jobs", "locations")
