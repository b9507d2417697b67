"""Aggregations for the dashboard charts: posting counts per day and category.

Each takes a listing (see ``operators.mart.build_listing``) and counts distinct IDs, so duplicate
rows and exploded lists do not inflate the counts. Spark deduplicates on category and ID together,
which distributes even a heavily skewed category across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.locations import clean_location, province
from jobmart.functions.text import split_distinct_entries, split_list
from jobmart.functions.times import period_start
from jobmart.operators.ranking import rank_by_count
from jobmart.runtime import get_shuffle_partitions

DATE_COLUMN = "snapshot_date"
FILTER_FIELDS = ("job_name", "province", "education", "experience")


def count_distinct_postings() -> Column:
    """Return the aggregate expression shared by the charts: the count of distinct posting IDs."""
    return F.expr("count(DISTINCT id) AS postings")


def postings_by_region(listing: DataFrame) -> DataFrame:
    """Count postings per normalized location, per province and in total, with the rollup level in ``level``.

    A posting in two districts of the same province counts once for that province.
    """
    posting_locations = (
        listing.select(
            DATE_COLUMN, "id", F.explode(split_list("location_name")).alias("entry")
        )
        .withColumn("location_name", clean_location("entry"))
        .withColumn("province", F.substring_index("location_name", " ", 1))
    )
    group_cols = [DATE_COLUMN, "province", "location_name"]
    level = F.expr(
        "element_at(array('location', 'province', NULL, 'total'), int(grouping_id()) + 1)"
    )
    return (
        posting_locations.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(level.alias("level"), count_distinct_postings())
        .select(DATE_COLUMN, "level", "province", "location_name", "postings")
    )


def _count_with_share(df: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Count postings per key and label, with their ``share`` of the key's total, in a single pass.

    Each window partition has one row per label plus a subtotal row, so its maximum count is the key's total.
    """
    counts = df.groupingSets([[*keys, label_col], keys], *keys, label_col).agg(
        F.grouping(label_col).alias("whole"), count_distinct_postings()
    )
    share = F.col("postings") / F.max("postings").over(Window.partitionBy(*keys))
    return (
        counts.withColumn("share", share)
        .where("whole = 0")
        .select(*keys, label_col, "postings", "share")
    )


def postings_by_category(listing: DataFrame, column: str) -> DataFrame:
    """Count postings per value of ``column``, including null, with their ``share`` of the daily total."""
    return _count_with_share(listing, [DATE_COLUMN], column)


def postings_by_education(listing: DataFrame) -> DataFrame:
    """Count postings per required education level."""
    return postings_by_category(listing, "required_education_level_name")


def postings_by_experience(listing: DataFrame) -> DataFrame:
    """Count postings per required experience level."""
    return postings_by_category(listing, "experience_level_name")


def _rank_list_entries(
    listing: DataFrame, output_col: str, entries: Column
) -> DataFrame:
    counts = listing.select(
        DATE_COLUMN, "id", F.explode(entries).alias(output_col)
    ).groupBy(DATE_COLUMN, output_col)
    return rank_by_count(
        counts.agg(count_distinct_postings()), [DATE_COLUMN], "postings"
    )


def postings_by_keyword(listing: DataFrame) -> DataFrame:
    """Count postings per non-empty keyword. Ties get the same ``rank``."""
    return _rank_list_entries(listing, "keyword", split_distinct_entries("keyword"))


def postings_by_job(listing: DataFrame) -> DataFrame:
    """Count postings per job name, including the empty string. Ties get the same ``rank``."""
    return _rank_list_entries(listing, "job_name", split_list("job_name"))


def industry_trend(
    listing: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Count postings per industry and posting period at each time grain."""
    period_by_grain = F.create_map(
        *(
            col
            for grain in grains
            for col in (F.lit(grain), period_start("posting_date", grain))
        )
    )
    return (
        listing.select(DATE_COLUMN, "industry_name", "id", "posting_date")
        .where(F.col("posting_date").isNotNull())
        .select(
            DATE_COLUMN,
            "industry_name",
            "id",
            F.explode(period_by_grain).alias("grain", "period_start"),
        )
        .groupBy(DATE_COLUMN, "industry_name", "grain", "period_start")
        .agg(count_distinct_postings())
    )


def benefits_by_job(listing: DataFrame, benefit_column: str = "keyword") -> DataFrame:
    """Count postings per job and benefit, with their ``share`` of the job's total.

    A single-row posting emits each pair once, so only multi-row postings need their IDs shuffled for a distinct count.
    """
    postings = listing.select(
        DATE_COLUMN, "id", "job_name", F.col(benefit_column).alias("benefits")
    )
    postings = postings.repartition(
        get_shuffle_partitions(listing.sparkSession), DATE_COLUMN, "id"
    ).distinct()
    duplicate_id = F.when(
        F.count("*").over(Window.partitionBy(DATE_COLUMN, "id")) > 1, F.col("id")
    )
    # Append an empty-string sentinel to every posting so that its count is the job's total.
    benefits = F.array_append(split_distinct_entries("benefits"), "")
    counts = (
        postings.select(
            DATE_COLUMN,
            duplicate_id.alias("repeated"),
            benefits.alias("benefits"),
            "job_name",
        )
        .withColumn("job_name", F.explode(split_distinct_entries("job_name")))
        .withColumn("benefit", F.explode("benefits"))
        .groupBy(DATE_COLUMN, "job_name", "benefit")
        .agg(
            F.expr("count_if(repeated IS NULL) + count(DISTINCT repeated) AS postings")
        )
    )
    share = F.col("postings") / F.max("postings").over(
        Window.partitionBy(DATE_COLUMN, "job_name")
    )
    return counts.withColumn("share", share).where("benefit <> ''")


def pivot_benefits(benefits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``benefits_by_job`` output to one row per day and job, with a share column per benefit in ``columns``."""
    return (
        benefits.groupBy(DATE_COLUMN, "job_name")
        .pivot("benefit", list(columns))
        .max("share")
        .fillna(0.0)
    )


def build_filter_cube(listing: DataFrame) -> DataFrame:
    """Count postings for every combination of the dashboard's four optional filters.

    ``unset_mask`` is a bitmask of the unset filters, from 8 for job down to 1 for experience. It
    distinguishes an unset filter from a null value.
    """
    provinces = F.array_distinct(F.transform(F.split("location_name", ","), province))
    cube_df = (
        listing.select(
            "id",
            "job_name",
            F.col("required_education_level_name").alias("education"),
            F.col("experience_level_name").alias("experience"),
            F.explode(provinces).alias("province"),
        )
        .withColumn("job_name", F.explode(F.array_distinct(split_list("job_name"))))
        .cube(*FILTER_FIELDS)
        .agg(F.grouping_id().cast("int").alias("unset_mask"), count_distinct_postings())
    )
    return cube_df.select("unset_mask", *FILTER_FIELDS, "postings")
