"""Validate and audit the collector's API response log.

The log has one row per response: ``run_id``, ``snapshot_ts``, ``page``, ``status``, ``body`` and
``fetched_at``. Rows with the same run and page are duplicates and count once. Bodies are large, so
they are reduced to a few summary columns before shuffling.
"""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions import payloads
from jobmart.functions.times import SEOUL_TIMEZONE, Snapshot, snapshot_keys
from jobmart.operators.snapshots import in_snapshots
from jobmart.runtime import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
    splittable,
    maybe_repartition,
)

register_pickle_by_value(__name__)

PAGE_SIZE = 110
PAGE_KEY = ["run_id", "page"]

_PAGES_PER_CHUNK = 10_000
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def plan_remaining_pages(searches: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per search and ``page`` from 1 to ``ceil(total / page_size)``."""
    last_page = F.expr(f"(total - 1) div {page_size} + 1")
    # Distribute pages across tasks in chunks so that a huge search never lands in a single array or task.
    chunk_starts = F.sequence(F.lit(1), last_page, F.lit(_PAGES_PER_CHUNK))
    chunk_pages = F.sequence(
        "first", F.least(F.col("first") + (_PAGES_PER_CHUNK - 1), last_page)
    )
    return (
        searches.withColumn(
            "first", F.explode(F.when(F.col("total") > 0, chunk_starts))
        )
        .repartition(get_shuffle_partitions(searches.sparkSession))
        .withColumn("page", F.explode(chunk_pages.cast("array<int>")))
        .drop("first")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``answered`` (status 200), ``readable`` (answered with a single JSON object) and the ``jobs`` text."""
    is_success = F.col("status").eqNullSafe(200)
    parsed = F.col("parsed")
    return (
        pages.withColumn(
            "parsed", payloads.parse_body(F.when(is_success, F.col("body")))
        )
        .withColumns(
            {
                "answered": is_success,
                "readable": payloads.is_json_object(parsed),
                "jobs": payloads.extract_jobs_object(parsed, F.col("body")),
            }
        )
        .drop("parsed")
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add each response's error ``reason`` and the resulting ``verdict``.

    A failed first page leaves the run without a total, and a malformed body may contain any number of
    postings, so both are ``fatal``. A later page with a non-200 status is only ``skipped``.
    """
    reason = F.expr("""CASE WHEN NOT answered THEN 'bad_status'
                WHEN NOT readable THEN 'bad_json'
                WHEN jobs IS NULL THEN 'no_jobs' END""")
    verdict = F.expr(
        """CASE WHEN reason = 'bad_json' OR (page = 0 AND reason IS NOT NULL) THEN 'fatal'
                WHEN reason = 'bad_status' THEN 'skipped'
                ELSE 'ok' END"""
    )
    return (
        parse_pages(pages).withColumn("reason", reason).withColumn("verdict", verdict)
    )


def _run_failed() -> Column:
    return F.expr("bool_or(verdict = 'fatal') OR NOT bool_or(page = 0)")


def _first_page_total() -> Column:
    return payloads.extract_reported_total(F.when(F.col("page") == 0, F.col("jobs")))


def get_page_verdicts(pages: DataFrame) -> DataFrame:
    """Return one row per response with its ``verdict`` and ``reason``."""
    return classify_pages(pages).select(*PAGE_KEY, "verdict", "reason").distinct()


def flag_failed_runs(verdicts: DataFrame) -> DataFrame:
    """Add ``run_failed`` to page verdicts, true if the run has a fatal page or is missing its first page."""
    runs = verdicts.groupBy("run_id").agg(_run_failed().alias("run_failed"))
    return verdicts.join(splittable(runs), "run_id")


def get_rejected_responses(pages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the full skipped and fatal responses, deduplicated, with their verdict and reason."""
    rejected = verdicts.where(F.col("verdict") != "ok")
    return pages.join(rejected, PAGE_KEY).dropDuplicates(PAGE_KEY)


def summarize_runs(pages: DataFrame, zone: str = SEOUL_TIMEZONE) -> DataFrame:
    """Return one row per run with its snapshot keys, ``failed`` flag, ``total`` and ``pages_skipped``."""
    classified = classify_pages(pages).select(
        *PAGE_KEY, "snapshot_ts", "verdict", _first_page_total().alias("total")
    )
    runs = classified.groupBy("run_id").agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        _run_failed().alias("failed"),
        F.coalesce(F.max("total"), F.lit(0)).alias("total"),
        F.expr("count(DISTINCT IF(verdict = 'skipped', page, NULL))").alias(
            "pages_skipped"
        ),
    )
    return runs.withColumns(snapshot_keys("snapshot_ts", zone)).drop("snapshot_ts")


def get_run_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the deduplicated status 200 pages of the given runs, with the run columns and the ``jobs`` text."""
    successful_pages = pages.where(F.col("status") == 200).select(
        *PAGE_KEY, "status", "body"
    )
    return parse_pages(
        successful_pages.join(runs, "run_id").dropDuplicates(PAGE_KEY)
    ).drop("body")


def get_snapshot_pages(pages: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return all pages of runs that started in the snapshot's hour, including pages logged under a later snapshot."""
    run_starts = (
        pages.groupBy("run_id")
        .agg(F.min("snapshot_ts").alias("began"))
        .withColumns(snapshot_keys("began"))
    )
    return pages.join(
        splittable(run_starts.where(in_snapshots([snapshot]))), "run_id", "left_semi"
    )


def build_refetch_plan(pages: DataFrame) -> DataFrame:
    """Return the pages each run must refetch, with the ``reason`` and the expected posting count (``due``).

    These are the planned pages that failed, were malformed or were never logged (``lost``). A run
    without a valid first page cannot be planned yet, so only that page is returned, with a null ``due``.
    """
    classified = materialize(
        classify_pages(pages)
        .select(*PAGE_KEY, "verdict", "reason", _first_page_total().alias("total"))
        .distinct()
    )
    totals = classified.groupBy("run_id").agg(F.max("total").alias("total"))
    planned = totals.withColumn("page", F.lit(0)).unionByName(
        plan_remaining_pages(totals)
    )
    expected_count_sql = (
        f"least(greatest(total - bigint(page) * {PAGE_SIZE}, 0), {PAGE_SIZE})"
    )
    return (
        planned.join(classified.drop("total"), PAGE_KEY, "left")
        .where("verdict IS DISTINCT FROM 'ok'")
        .selectExpr(
            *PAGE_KEY,
            "coalesce(reason, 'lost') AS reason",
            f"IF(page = 0, NULL, {expected_count_sql}) AS due",
        )
    )


def collection_completeness(pages: DataFrame) -> DataFrame:
    """Reconcile each run's reported total with the postings received.

    ``missing`` counts postings lost to failed pages. ``repeated_ids`` counts ids received more than
    once because the results shifted during pagination.
    """
    posting_ids = F.transform(
        payloads.extract_posting_texts("jobs"),
        lambda text: payloads.parse_posting(text, "id")["id"],
    )
    distinct_pages = (
        parse_pages(maybe_repartition(pages))
        .select(*PAGE_KEY, _first_page_total().alias("total"), posting_ids.alias("ids"))
        .distinct()
    )
    per_id = (
        distinct_pages.select(
            "run_id", "total", F.posexplode_outer("ids").alias("position", "id")
        )
        .groupBy("run_id", "id")
        .agg(F.max("total").alias("total"), F.count("position").alias("copies"))
    )
    per_run = per_id.groupBy("run_id").agg(
        F.max("total").alias("total"),
        F.sum("copies").alias("received"),
        F.count("id").alias("distinct_ids"),
        F.expr("count_if(id IS NOT NULL AND copies > 1)").alias("repeated_ids"),
    )
    missing = F.expr("IF(total <= distinct_ids, 0, total - distinct_ids)")
    return per_run.withColumn("missing", missing)


def _iter_field_types(obj: dict, prefix: str = "") -> Iterator[tuple[str, str]]:
    for key, value in obj.items():
        yield prefix + key, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            yield from _iter_field_types(value, f"{prefix}{key}.")


def _describe_fields(examples: pd.Series) -> pd.Series:
    return examples.map(lambda text: sorted(set(_iter_field_types(json.loads(text)))))


def profile_fields(pages: DataFrame, zone: str = SEOUL_TIMEZONE) -> DataFrame:
    """Count postings by snapshot, field path and JSON type.

    Postings have few distinct schemas. They are counted by schema first, so only one example per
    schema has to be traversed recursively for its fields.
    """
    snapshot_cols = snapshot_keys("snapshot_ts", zone)
    successful_pages = (
        maybe_repartition(pages)
        .where("status = 200")
        .dropDuplicates(PAGE_KEY)
        .withColumns(snapshot_cols)
    )
    postings = parse_pages(successful_pages).select(
        *snapshot_cols,
        F.explode(payloads.extract_posting_texts("jobs")).alias("posting"),
    )
    # A posting with duplicate keys cannot be parsed as a variant, so it is grouped by its raw text instead.
    schema_key = F.coalesce(F.schema_of_variant(F.try_parse_json("posting")), "posting")
    schema_counts = (
        postings.where(F.col("posting").isNotNull())
        .groupBy(*snapshot_cols, F.unhex(F.md5(schema_key)))
        .agg(F.first("posting").alias("example"), F.count("*").alias("postings"))
    )
    describe_fields_udf = F.pandas_udf(
        _describe_fields, "array<struct<field_path: string, json_type: string>>"
    )
    return (
        schema_counts.select(
            *snapshot_cols, "postings", F.inline(describe_fields_udf("example"))
        )
        .groupBy(*snapshot_cols, "field_path", "json_type")
        .agg(F.sum("postings").alias("postings"))
    )
