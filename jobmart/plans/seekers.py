"""Queries that match job seekers against the open postings."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.jobs.dashboard import publish_feeds, publish_personal_panels
from jobmart.jobs.profiles import publish_repaired_profiles
from jobmart.operators import matching
from jobmart.runtime import allocate_shared_dir
from jobmart.sources.tables import read_lake, read_profiles


def profile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each seeker to the open postings for their desired job that they are eligible for."""
    return matching.profile_matches(
        read_lake(spark, data_dir), read_profiles(spark, data_dir)
    )


def personal_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each seeker's five newest and five soonest-closing matches."""
    path = output_dir or allocate_shared_dir(spark, "feeds")
    return publish_feeds(
        read_lake(spark, data_dir), read_profiles(spark, data_dir), path
    )


def personal_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seeker's summary metrics: counts of desired-job, eligible, new and closing postings."""
    return matching.personal_dashboard(
        read_lake(spark, data_dir), read_profiles(spark, data_dir)
    )


def dashboard_by_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each seeker's dashboard panels, personalized by job, region, education and experience."""
    path = output_dir or allocate_shared_dir(spark, "personal-panels")
    return publish_personal_panels(
        read_lake(spark, data_dir), read_profiles(spark, data_dir), path
    )


def skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested skills for each seeker's desired job that their profile lacks."""
    return matching.skill_gaps(
        read_lake(spark, data_dir), read_profiles(spark, data_dir)
    )


def skill_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand (postings that request it) with supply (seekers who have or want it) for each skill."""
    return matching.skill_supply_demand(
        read_lake(spark, data_dir), read_profiles(spark, data_dir)
    )


def repair_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write profiles with jobs, skills and provinces normalized to the posting vocabulary, and report unknown terms."""
    root = output_dir or allocate_shared_dir(spark, "repaired")
    repaired_profiles = publish_repaired_profiles(
        read_lake(spark, data_dir), read_profiles(spark, data_dir), root
    )
    return repaired_profiles.select(
        "user_id", "desired_job", "job_known", "known_skills", "unknown_words", "region"
    )
