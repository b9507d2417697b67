"""Job market queries: demand, competition, salaries and skills."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.jobs.dashboard import publish_job_sketches
from jobmart.operators import market, sketches, skills
from jobmart.operators.snapshots import get_all_postings
from jobmart.runtime import allocate_shared_dir
from jobmart.sources.tables import read_lake


def _read_posting_job_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_all_postings(read_lake(spark, data_dir), "job_name")


def competition_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute competition metrics per job and experience level."""
    return market.competition_by_job(read_lake(spark, data_dir))


def salary_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual salary quartiles per job and seniority level."""
    return market.salary_by_job(read_lake(spark, data_dir))


def company_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's postings, views, applications, market share and top job."""
    return market.company_hiring(read_lake(spark, data_dir))


def job_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand per job and skill, with its share, weekly change and seven-day moving average."""
    return market.job_demand_trend(read_lake(spark, data_dir))


def open_postings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current postings that open, stay open and close on each upcoming day, per industry."""
    return market.open_postings_calendar(read_lake(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring pairs of jobs and skills and compute their lift."""
    return skills.skill_pairs(_read_posting_job_names(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-demand technology stacks as frequent itemsets of up to five terms."""
    return skills.frequent_skill_sets(_read_posting_job_names(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score jobs and skills by their centrality in the co-occurrence graph."""
    return skills.skill_centrality(_read_posting_job_names(spark, data_dir))


def approx_postings_by_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per day and job, then estimate daily, weekly and overall posting counts from them."""
    root = output_dir or allocate_shared_dir(spark, "job-sketches")
    return sketches.estimate_postings(
        publish_job_sketches(read_lake(spark, data_dir), root)
    )


def approx_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of views per day and job."""
    return sketches.view_percentiles(read_lake(spark, data_dir))
