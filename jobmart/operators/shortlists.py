"""Top-k posting lists and user filters for the dashboard.

Each query takes a listing (see ``operators.mart.build_listing``). Postings are deduplicated before
ranking, so each appears once and its counters are never summed. Ties are broken by smallest id.
The daily lists rank on just the id and one sort column, then aggregate text columns for the top k only.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.locations import PROVINCES, extract_provinces
from jobmart.functions.text import split_distinct_entries, split_list
from jobmart.operators.ranking import top_k
from jobmart.operators.snapshots import max_aggregates

DAY_COLUMN = "snapshot_date"
DEFAULT_TOP_K = 10
CLOSING_DAYS = 7

_HEADLINE_COLUMNS = ("title", "company_name", "url")


@dataclass(frozen=True)
class DashboardFilter:
    """User-selected filter criteria. An empty field matches every posting; values within a field are ORed."""

    jobs: Collection[str] = ()
    regions: Collection[str] = ()
    education: Collection[str] = ()
    experience: Collection[str] = ()

    def matches(self) -> Column:
        """Build the filter predicate for a listing. Regions may be given by short name or display name."""
        predicate = F.lit(True)
        if self.jobs:
            predicate &= F.arrays_overlap(
                split_list("job_name"), F.lit(list(self.jobs))
            )
        if self.regions:
            region_names = {*self.regions}
            region_names.update(
                *(
                    aliases
                    for aliases in PROVINCES.items()
                    if region_names.intersection(aliases)
                )
            )
            predicate &= F.arrays_overlap(
                extract_provinces("location_name"), F.lit(sorted(region_names))
            )
        if self.education:
            predicate &= F.col("required_education_level_name").isin(*self.education)
        if self.experience:
            predicate &= F.col("experience_level_name").isin(*self.experience)
        return predicate


def filter_postings(listing: DataFrame, filters: DashboardFilter) -> DataFrame:
    """Return one row per day and posting that matches the filters."""
    agg_exprs = max_aggregates("title", "company_name", "read_cnt", "apply_cnt")
    return listing.where(filters.matches()).groupBy(DAY_COLUMN, "id").agg(*agg_exprs)


def _deduplicate_postings(listing: DataFrame, column: str) -> DataFrame:
    return listing.groupBy(DAY_COLUMN, "id").agg(*max_aggregates(column))


def _top_k_per_day(
    listing: DataFrame,
    postings: DataFrame,
    order_by: Column,
    k: int,
    *extra_columns: str,
) -> DataFrame:
    """Return the top ``k`` postings per day, enriched with the listing's headline columns and ``extra_columns``."""
    # Safe to broadcast: there are at most k rows per day.
    ranked = F.broadcast(top_k(postings, [DAY_COLUMN], [order_by, "id"], k))
    display_columns = (*_HEADLINE_COLUMNS, *extra_columns)
    enriched = (
        listing.selectExpr(
            f"{DAY_COLUMN} AS listed_day", "id AS listed_id", *display_columns
        )
        .join(ranked, F.expr(f"{DAY_COLUMN} <=> listed_day AND id <=> listed_id"))
        .groupBy(*ranked.columns)
        .agg(*max_aggregates(*display_columns))
    )
    return enriched.select(
        DAY_COLUMN,
        "rank",
        "id",
        *_HEADLINE_COLUMNS,
        *postings.drop(DAY_COLUMN, "id").columns,
        *extra_columns,
    )


def most_viewed(listing: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` postings per day by view count."""
    return _top_k_per_day(
        listing,
        _deduplicate_postings(listing, "read_cnt"),
        F.desc_nulls_last("read_cnt"),
        k,
    )


def most_applied(listing: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` postings per day by application count."""
    return _top_k_per_day(
        listing,
        _deduplicate_postings(listing, "apply_cnt"),
        F.desc_nulls_last("apply_cnt"),
        k,
        "read_cnt",
    )


def newest_postings(listing: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` postings per day with the latest posting date."""
    return _top_k_per_day(
        listing,
        _deduplicate_postings(listing, "posting_date"),
        F.desc_nulls_last("posting_date"),
        k,
    )


def closing_soon(
    listing: DataFrame, k: int = DEFAULT_TOP_K, days: int = CLOSING_DAYS
) -> DataFrame:
    """Return the ``k`` postings per day that expire soonest, within ``days`` days of the snapshot date."""
    expiring = (
        _deduplicate_postings(listing, "expiration_date")
        .withColumn("days_left", F.datediff("expiration_date", DAY_COLUMN))
        .where(F.col("days_left").between(0, days))
    )
    return _top_k_per_day(listing, expiring, F.asc("days_left"), k)


def top_viewed_by_job(listing: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` postings by view count for each day and job name.

    The result grows with the number of job names and cannot be broadcast, so text is aggregated in the same pass.
    """
    display_columns = ("title", "company_name", "read_cnt")
    postings = (
        listing.withColumn("job_name", F.explode(split_distinct_entries("job_name")))
        .groupBy(DAY_COLUMN, "job_name", "id")
        .agg(*max_aggregates(*display_columns))
    )
    ranked = top_k(
        postings, [DAY_COLUMN, "job_name"], [F.desc_nulls_last("read_cnt"), "id"], k
    )
    return ranked.select(DAY_COLUMN, "job_name", "rank", "id", *display_columns)
