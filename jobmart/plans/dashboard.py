"""Queries for the dashboard's lists and charts. Each day is reported as of its latest snapshot."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.jobs.dashboard import publish_dashboard
from jobmart.operators import charts, shortlists
from jobmart.operators.mart import build_daily_listing, build_snapshot_listing
from jobmart.operators.shortlists import DashboardFilter
from jobmart.runtime import allocate_shared_dir
from jobmart.sources.tables import read_lake

CAPITAL_AREA_DATA_JOBS = DashboardFilter(
    jobs=("데이터엔지니어", "Spark"), regions=("서울시", "경기도")
)


def _read_daily_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_listing(read_lake(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest snapshot's charts and lists for every job, and read them back."""
    return publish_dashboard(
        read_lake(spark, data_dir),
        output_dir or allocate_shared_dir(spark, "dashboard"),
    )


def dashboard_filter(
    spark: SparkSession, data_dir: str, wanted: DashboardFilter = CAPITAL_AREA_DATA_JOBS
) -> DataFrame:
    """Return each day's postings that match the filter, which defaults to data jobs in the Seoul area."""
    return shortlists.filter_postings(_read_daily_listing(spark, data_dir), wanted)


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest snapshot's postings for every combination of the four filter dimensions."""
    return charts.build_filter_cube(build_snapshot_listing(read_lake(spark, data_dir)))


def top_viewed_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten postings by view count for each day and job or skill."""
    return shortlists.top_viewed_by_job(_read_daily_listing(spark, data_dir))


def most_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten postings per day by view count."""
    return shortlists.most_viewed(_read_daily_listing(spark, data_dir))


def most_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten postings per day by application count."""
    return shortlists.most_applied(_read_daily_listing(spark, data_dir))


def newest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten postings per day with the latest posting date."""
    return shortlists.newest_postings(_read_daily_listing(spark, data_dir))


def closing_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten postings per day that expire soonest within the next week."""
    return shortlists.closing_soon(_read_daily_listing(spark, data_dir))


def postings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per day by location, by province and in total."""
    return charts.postings_by_region(_read_daily_listing(spark, data_dir))


def postings_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per day and required education level."""
    return charts.postings_by_education(_read_daily_listing(spark, data_dir))


def postings_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per day and required experience level."""
    return charts.postings_by_experience(_read_daily_listing(spark, data_dir))


def postings_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords by posting count for each day."""
    return charts.postings_by_keyword(_read_daily_listing(spark, data_dir))


def postings_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank job names by posting count for each day."""
    return charts.postings_by_job(_read_daily_listing(spark, data_dir))


def industry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per industry by the day, week and month of their posting date."""
    return charts.industry_trend(_read_daily_listing(spark, data_dir))


def benefits_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each benefit is offered in the postings for each job."""
    return charts.benefits_by_job(_read_daily_listing(spark, data_dir))
