"""Collection job: ingest API pages into raw JSON snapshots."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.times import Snapshot
from jobmart.operators import pages as page_ops
from jobmart.runtime import collect_bounded, materialize, splittable
from jobmart.sources.api import Transport, read_pages, read_searches
from jobmart.sources.files import replace_table
from jobmart.sources.raw import RawStore

log = logging.getLogger(__name__)


class CollectionFailed(RuntimeError):
    """Raised when no run of a scheduled collection could be stored."""


@dataclass(frozen=True)
class CollectionResult:
    """The result of ``store_runs``: one summary row per run, and the snapshots that were written to."""

    runs: DataFrame
    snapshots: list[Snapshot]


def store_runs(pages: DataFrame, raw_root: str) -> CollectionResult:
    """Validate every run in a response log and write the successful runs to their snapshots.

    A failed run writes nothing and does not block the others. Storing a run again overwrites
    only that run's documents.
    """
    runs = materialize(page_ops.summarize_runs(pages))
    snapshot_counts = runs.groupBy("snapshot_date", "snapshot_hour").agg(
        F.expr("count_if(NOT failed)"),
        F.count_if("failed"),
        F.expr("sum(IF(failed, 0, pages_skipped))"),
    )
    snapshots = []
    for day, hour, num_stored, num_failed, num_skipped in sorted(
        collect_bounded(snapshot_counts)
    ):
        level = logging.WARNING if num_failed or num_skipped else logging.INFO
        message = "Snapshot %s %02dh: %d runs stored, %d failed, %d pages skipped"
        log.log(level, message, day, hour, num_stored, num_failed, num_skipped)
        if num_stored:
            snapshots.append(Snapshot(day, hour))
    successful_runs = runs.where(~F.col("failed"))
    RawStore(pages.sparkSession, raw_root).write(
        page_ops.get_run_pages(pages, successful_runs), successful_runs
    )
    return CollectionResult(runs, snapshots)


def build_collection_report(result: CollectionResult, raw_root: str) -> DataFrame:
    """Report each run's outcome and its current posting count in the raw store."""
    runs = result.runs
    posting_counts = (
        RawStore(runs.sparkSession, raw_root)
        .read(result.snapshots)
        .groupBy(F.col("source").try_cast("bigint").alias("run_id"))
        .agg(F.sum(F.array_size("jobs.job")).alias("postings"))
    )
    return runs.join(posting_counts, "run_id", "left").selectExpr(
        "run_id",
        "snapshot_date",
        "snapshot_hour",
        "IF(failed, 'failed', 'stored') AS outcome",
        *(
            f"IF(failed, NULL, {name}) AS {name}"
            for name in ("total", "pages_skipped", "postings")
        ),
    )


def fetch_pages(
    searches: DataFrame, transport: Transport, run_time: datetime
) -> DataFrame:
    """Run searches against the API and return the results as a response log."""
    return (
        read_searches(searches, transport)
        .drop("total")
        .withColumn("snapshot_ts", F.lit(run_time))
    )


def retry_failed_pages(
    pages: DataFrame, transport: Transport, attempts: int
) -> DataFrame:
    """Refetch failed or missing pages up to ``attempts`` times and return the updated response log.

    One malformed page fails a whole run, so restarting a long run would rarely succeed. The first
    page determines which other pages to request, so recovering it takes an extra attempt to fetch them.
    """
    run_aggs = [F.min("snapshot_ts").alias("snapshot_ts")]
    if "filters" in pages.columns:
        run_aggs.append(F.first("filters").alias("filters"))
    for _ in range(attempts):
        retry_keys = materialize(
            page_ops.build_refetch_plan(pages).select(*page_ops.PAGE_KEY)
        )
        if retry_keys.isEmpty():
            break
        requests = retry_keys.join(
            splittable(pages.groupBy("run_id").agg(*run_aggs)), "run_id"
        )
        pages = pages.join(retry_keys, page_ops.PAGE_KEY, "left_anti").unionByName(
            read_pages(requests, transport)
        )
    return pages


def collect_snapshot(pages: DataFrame, run_time: datetime, raw_root: str) -> str:
    """Store the runs scheduled for the hour of ``run_time`` and return the snapshot's path.

    Raises ``CollectionFailed`` if no run succeeded, so that the scheduler retries.
    """
    snapshot = Snapshot.at(run_time)
    if (
        snapshot
        not in store_runs(
            page_ops.get_snapshot_pages(pages, snapshot), raw_root
        ).snapshots
    ):
        raise CollectionFailed(f"No run scheduled for {run_time} could be stored")
    return RawStore(pages.sparkSession, raw_root).location(snapshot)


def quarantine_pages(pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine skipped and fatal responses for refetching, and return each page's validation result."""
    verdicts = materialize(page_ops.get_page_verdicts(pages))
    replace_table(page_ops.get_rejected_responses(pages, verdicts), quarantine_path)
    return page_ops.flag_failed_runs(verdicts)
