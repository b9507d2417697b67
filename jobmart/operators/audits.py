"""Data quality audits of the raw store and the lake: missing, malformed, misfiltered and dropped records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions import locations
from jobmart.functions.payloads import get_source_field
from jobmart.functions.text import entry_count, split_list, trim
from jobmart.functions.times import day_of_text, parse_time
from jobmart.operators.flatten import CategoryFilter, explode_postings
from jobmart.operators.mart import has_all_lists
from jobmart.schemas import LIST_COLUMNS, SNAPSHOT_KEY_SCHEMA

SNAPSHOT_COLUMNS = SNAPSHOT_KEY_SCHEMA.names
SCHEDULED_HOURS = (10, 12, 14, 16, 18, 20)
CODED_LISTS = ("industry", "location", "job_type", "job_mid", "job")


def category_filter_audit(documents: DataFrame) -> DataFrame:
    """Count postings per pair of category and industry codes, and flag which filter modes match each pair."""
    code_names = ("job_mid_code", "industry_code")
    counts = (
        explode_postings(documents)
        .select(
            *(
                get_source_field("posting", name).alias(name)
                for name in ("id", *code_names)
            )
        )
        .groupBy(*code_names)
        .agg(F.count("*").alias("elements"), F.count_distinct("id").alias("postings"))
    )
    code_cols = [F.col(name) for name in code_names]
    return counts.withColumns(
        {
            "kept_by_substring": CategoryFilter().keeps(*code_cols),
            "kept_by_entry": CategoryFilter(whole_entries=True).keeps(*code_cols),
        }
    )


def missed_snapshots(
    lake: DataFrame,
    file_listing: DataFrame,
    start_date: date,
    hours: Sequence[int] = SCHEDULED_HOURS,
) -> DataFrame:
    """Classify each scheduled snapshot up to the lake's latest date as ``present``, ``empty`` or ``missing``.

    ``change`` is the difference in posting count from the previous present snapshot. The row count is
    bounded by the schedule, so the window can safely run in a single partition.
    """
    counts = (
        lake.where(F.col("snapshot_date") >= start_date)
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg(F.count_distinct("id").alias("postings"))
    )
    suffix_expr = "printf('_%s_%02dh.parquet', replace(string(snapshot_date), '-', '_'), snapshot_hour)"
    expected_snapshots = (
        counts.agg(F.max("snapshot_date").alias("last_day"))
        .select(
            F.explode(F.sequence(F.lit(start_date), "last_day")).alias("snapshot_date")
        )
        .withColumn("snapshot_hour", F.explode(F.lit(list(hours))))
        .withColumn("ending", F.expr(suffix_expr))
    )
    file_suffixes = file_listing.selectExpr(
        "right(path, length('_YYYY_MM_DD_HHh.parquet')) AS ending", "true AS has_file"
    )
    return (
        expected_snapshots.join(counts, SNAPSHOT_COLUMNS, "left")
        .join(file_suffixes.distinct(), "ending", "left")
        .selectExpr(
            *SNAPSHOT_COLUMNS,
            """CASE WHEN postings > 0 THEN 'present'
                    WHEN has_file THEN 'empty'
                    ELSE 'missing' END AS state""",
            "coalesce(postings, 0) AS postings",
            """postings - lag(postings) IGNORE NULLS OVER (ORDER BY snapshot_date, snapshot_hour)
               AS change""",
        )
    )


def lake_quality_report(lake: DataFrame) -> DataFrame:
    """Count the rows per snapshot with each data quality issue that affects the mart.

    Rows with the same ID are compared by a 64-bit hash to avoid shuffling their text columns.
    """
    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = F.expr(
        f"xxhash64({', '.join(f'`{c}`, `{c}` IS NULL' for c in lake.columns)})"
    )
    deadline = F.col("deadline")
    issue_conditions = {
        "null_list_rows": ~has_all_lists(),
        "null_counter_rows": F.expr("read_cnt IS NULL OR apply_cnt IS NULL"),
        "bad_posting_dates": parse_time("posting_date").isNull(),
        "bad_opening_dates": parse_time("opening_date").isNull(),
        "bad_expiration_dates": deadline.isNull(),
        "expired_rows": deadline < F.col("snapshot_date"),
    }
    posting_stats = (
        lake.withColumns(
            {"fingerprint": row_hash, "deadline": day_of_text("expiration_date")}
        )
        .groupBy(*SNAPSHOT_COLUMNS, "id")
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(fingerprint) <> max(fingerprint) AS conflicting"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )
    return posting_stats.groupBy(*SNAPSHOT_COLUMNS).agg(
        F.sum("copies").alias("lake_rows"),
        F.count("*").alias("postings"),
        F.count_if("conflicting").alias("conflicting_ids"),
        *(F.sum(name).alias(name) for name in issue_conditions),
    )


def mart_fanout_audit(lake: DataFrame) -> DataFrame:
    """Compute the mart's row and posting counts per snapshot without building the mart."""
    keyword_count, job_count, location_count = map(entry_count, LIST_COLUMNS)
    posting_stats = (
        lake.withColumn(
            "fanout", F.coalesce(keyword_count * job_count * location_count, F.lit(0))
        )
        .groupBy(*SNAPSHOT_COLUMNS, "id")
        .agg(
            F.count("*").alias("copies"),
            F.sum("fanout").alias("total"),
            F.max("fanout").alias("widest"),
        )
    )
    return posting_stats.groupBy(*SNAPSHOT_COLUMNS).agg(
        F.sum("copies").alias("lake_rows"),
        F.sum("total").alias("mart_rows"),
        F.expr("count_if(widest > 0) AS mart_postings"),
        F.expr("count_if(widest = 0) AS lost_postings"),
        F.max("widest").alias("max_fanout"),
        F.expr("min(struct(-widest, id)).id AS max_fanout_id"),
    )


def location_cleanup(lake: DataFrame) -> DataFrame:
    """Return each distinct raw location with its normalized name and whether its province is recognized."""
    counts = (
        lake.select("id", "location_name")
        .distinct()
        .select("id", F.explode(split_list("location_name")).alias("raw_location"))
        .groupBy("raw_location")
        .agg(F.count_distinct("id").alias("postings"))
    )
    is_known_province = locations.province("raw_location").isin(
        list(locations.PROVINCES)
    )
    return counts.select(
        "raw_location",
        locations.clean_location("raw_location").alias("clean_location"),
        F.array_size(locations.levels("raw_location")).alias("levels"),
        F.coalesce(is_known_province, F.lit(False)).alias("known_province"),
        "postings",
    )


def code_dictionary(lake: DataFrame) -> DataFrame:
    """Build a code-to-name lookup table from the lake's parallel lists of codes and names.

    Lists are zipped by position, and only if their lengths match. If a code has multiple
    ``spellings``, the name used by the most postings is selected.
    """
    columns = [
        f"{kind}_{suffix}" for kind in CODED_LISTS for suffix in ("code", "name")
    ]
    stack_args = ", ".join(
        f"'{kind}', split({kind}_code, ','), split({kind}_name, ',')"
        for kind in CODED_LISTS
    )
    code_name_pairs = (
        lake.select("id", *columns)
        .distinct()
        .selectExpr(
            "id", f"stack({len(CODED_LISTS)}, {stack_args}) AS (kind, code, name)"
        )
        .where("array_size(code) = array_size(name)")
        .select("id", "kind", F.inline(F.arrays_zip("code", "name")))
        .withColumns({"code": trim("code"), "name": trim("name")})
        .where("code <> '' AND name <> ''")
    )
    # The subtotal row (null name) counts the code's postings across all name variants.
    counts = code_name_pairs.groupingSets(
        [["kind", "code", "name"], ["kind", "code"]], "kind", "code", "name"
    ).agg(F.count_distinct("id").alias("postings"))
    return counts.groupBy("kind", "code").agg(
        F.expr("min(IF(name IS NULL, NULL, struct(-postings, name))).name AS name"),
        F.count("name").alias("spellings"),
        F.max("postings").alias("postings"),
    )
