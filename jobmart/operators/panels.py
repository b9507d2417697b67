"""Build all dashboard panels for every selectable job as a single long-format table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.locations import to_display_name, extract_provinces
from jobmart.functions.text import split_distinct_entries
from jobmart.operators.ranking import top_k
from jobmart.operators.shortlists import CLOSING_DAYS, DEFAULT_TOP_K
from jobmart.operators.snapshots import max_aggregates


def _explode_jobs(rows: DataFrame) -> DataFrame:
    return rows.withColumn("job", F.explode(split_distinct_entries("job_name")))


def build_chart_panels(listing: DataFrame) -> DataFrame:
    """Count distinct postings per job, chart and label as ``amount``."""
    labels_by_panel = {
        "education": F.array("required_education_level_name"),
        "experience": F.array("experience_level_name"),
        "industry": F.array("industry_name"),
        "keyword": split_distinct_entries("keyword"),
        "region": F.transform(
            extract_provinces("location_name"), lambda name: to_display_name(name)
        ),
    }
    charts = F.map_from_arrays(
        F.lit(list(labels_by_panel)), F.array(*labels_by_panel.values())
    )
    return (
        _explode_jobs(listing.select("id", "job_name", charts.alias("charts")))
        .select("id", "job", F.explode_outer("charts").alias("panel", "labels"))
        .select("id", "job", "panel", F.explode_outer("labels").alias("label"))
        .where(F.col("label").isNotNull())
        .groupBy("job", "panel", "label")
        .agg(F.count_distinct("id").alias("amount"))
    )


def build_list_entries(postings: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot postings into one row per list (``panel``) they qualify for, with the posting id as ``label``.

    ``amount`` is the list's ranking metric: views, applications, days since posting or days left.
    """
    days_left = F.datediff("expiration_date", "snapshot_date").cast("long")
    entries = postings.withColumn("days_left", days_left).selectExpr(
        *passthrough_cols,
        "id AS label",
        f"""stack(4,
            'most_viewed', read_cnt, true,
            'most_applied', apply_cnt, true,
            'newest', bigint(datediff(snapshot_date, posting_date)), false,
            'closing_soon', IF(days_left BETWEEN 0 AND {CLOSING_DAYS}, days_left, NULL), false
        ) AS (panel, amount, highest_first)""",
    )
    return entries.where(F.col("amount").isNotNull())


def list_sort_order() -> list[Column | str]:
    """Return the sort keys that order ``build_list_entries`` rows within a list."""
    return [F.expr("IF(highest_first, amount, NULL)").desc(), "amount", "label"]


def build_list_panels(listing: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` rows of ``build_list_entries`` per job and list."""
    postings = (
        _explode_jobs(listing)
        .groupBy("job", "id", "snapshot_date")
        .agg(
            *max_aggregates("read_cnt", "apply_cnt", "posting_date", "expiration_date")
        )
    )
    top_entries = top_k(
        build_list_entries(postings, "job"), ["job", "panel"], list_sort_order(), k
    )
    return top_entries.select("job", "panel", "label", "amount")


def build_dashboard_panels(listing: DataFrame) -> DataFrame:
    """Build the chart and list panels for one snapshot's listing."""
    return build_chart_panels(listing).unionByName(build_list_panels(listing))
