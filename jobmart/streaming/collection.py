"""Streaming ingestion of collector runs into the raw store, the lake and the mart."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType

from jobmart.functions.times import to_snapshot_number
from jobmart.jobs.lake import load_collected_runs
from jobmart.jobs.scheduled import Layers
from jobmart.operators.pages import get_run_pages, summarize_runs
from jobmart.operators.snapshots import get_latest_snapshot_per_day
from jobmart.runtime import collect_bounded, create_local_df, splittable
from jobmart.schemas import (
    LONG,
    SNAPSHOT_KEY_SCHEMA,
    TABLE_SCHEMAS,
    concat_schemas,
    make_struct,
)
from jobmart.sources import files
from jobmart.sources.commits import ConsumerCheckpoint
from jobmart.sources.raw import RawStore
from jobmart.sources.state import StateTable
from jobmart.streaming.layers import MartSynchronizer
from jobmart.streaming.runner import cached, start_polling_stream, start

log = logging.getLogger(__name__)

_LOG_PARTITION_SCHEMA = make_struct(log_hour=LONG, batch=LONG)
_LOG_SCHEMA = concat_schemas(TABLE_SCHEMAS["api_pages"], _LOG_PARTITION_SCHEMA)
_RUN_SCHEMA = concat_schemas(
    make_struct(
        run_id=LONG, failed=BooleanType(), log_parts=ArrayType(_LOG_PARTITION_SCHEMA)
    ),
    SNAPSHOT_KEY_SCHEMA,
)


class RunCollector:
    """Keeps the raw store in sync with the successful runs seen so far, regardless of page arrival order.

    A late page can complete a run, fail it or move it to an earlier hour. Pages are therefore appended to a log
    partitioned by hour and batch, and each run affected by a batch is re-evaluated from its log partitions.
    """

    def __init__(self, spark: SparkSession, raw_root: str, state_root: str):
        self.state_root = state_root
        self.store = RawStore(spark, raw_root)
        self.log = files.PartitionedTable(
            spark, f"{state_root}/pages", _LOG_SCHEMA, _LOG_PARTITION_SCHEMA.names
        )
        self.runs = StateTable(spark, f"{state_root}/runs", _RUN_SCHEMA, "run_id")

    def start(self, pages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over ``api_pages`` rows."""
        return start(pages, f"{self.state_root}/checkpoint", self.apply, every)

    def failed_runs(self) -> DataFrame:
        """Return the runs excluded from the raw store, based on the pages received so far."""
        return (
            self.runs.read()
            .where("failed")
            .select("run_id", *SNAPSHOT_KEY_SCHEMA.names)
        )

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Safe to retry: logged pages are deduplicated and run state is updated last."""
        pages = pages.withColumns(
            {
                "log_hour": to_snapshot_number("snapshot_ts"),
                "batch": F.lit(batch_id).cast(LONG),
            }
        )
        self.log.append(pages)
        previous_runs_df = self.runs.matching(pages)
        run_partitions_df = pages.select("run_id", *_LOG_PARTITION_SCHEMA.names).union(
            previous_runs_df.select("run_id", F.inline("log_parts"))
        )
        log_parts = F.collect_set(F.struct(*_LOG_PARTITION_SCHEMA.names)).alias(
            "log_parts"
        )
        with cached(
            run_partitions_df.groupBy("run_id").agg(log_parts)
        ) as affected_runs_df:
            log_partitions = collect_bounded(
                affected_runs_df.select(F.inline("log_parts")).distinct()
            )
            logged_pages_df = self.log.read(log_partitions).join(
                splittable(affected_runs_df.select("run_id")), "run_id", "left_semi"
            )
            with cached(summarize_runs(logged_pages_df)) as runs_df:
                successful_runs_df = runs_df.where("NOT failed")
                self.store.write(
                    get_run_pages(logged_pages_df, successful_runs_df),
                    successful_runs_df,
                    previous_runs_df.where("NOT failed"),
                )
                if failed_count := runs_df.where("failed").count():
                    log.warning(
                        "Batch %d leaves %d runs failed or without their first page",
                        batch_id,
                        failed_count,
                    )
                self.runs.upsert(runs_df.join(affected_runs_df, "run_id"))


class LakeSynchronizer:
    """Keeps a lake's collector rows in sync with a raw store written by the streaming or batch collector.

    The store's ledger identifies the changed runs and their buckets, so nothing else is
    listed or read. Lake rows from other documents are preserved.
    """

    def __init__(
        self, spark: SparkSession, raw_root: str, lake_root: str, state_root: str
    ):
        self.spark = spark
        self.raw_root = raw_root
        self.lake_root = lake_root
        self.commits = RawStore(spark, raw_root).log
        self.bookmark = ConsumerCheckpoint(spark, state_root)

    def catch_up(self) -> None:
        """Process new raw store commits. The checkpoint advances last, so a restart replays them idempotently."""
        last_commit = self.bookmark.read()
        if self.commits.has_commit(last_commit + 1):
            self.bookmark.move_to(
                load_collected_runs(
                    self.spark, self.raw_root, self.lake_root, last_commit
                )
            )


def start_lake_updates(
    spark: SparkSession,
    raw_root: str,
    lake_root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run a ``LakeSynchronizer`` as a stream. Each trigger polls only for the next commit, regardless of log size."""
    return start_polling_stream(
        spark,
        checkpoint,
        LakeSynchronizer(spark, raw_root, lake_root, checkpoint).catch_up,
        every,
    )


class StreamingPipeline:
    """A single streaming job that loads incoming API pages into the raw store, the lake and the daily mart.

    Each layer reads the upstream layer's commits and checkpoints its own progress. A run invalidated by a late
    page is removed from all three, and its day falls back to the latest hour that still has a document.
    """

    def __init__(self, spark: SparkSession, layers: Layers, state_root: str):
        self.spark, self.state_root = spark, state_root
        self.collector = RunCollector(spark, layers.raw, f"{state_root}/collector")
        self.to_lake = LakeSynchronizer(
            spark, layers.raw, layers.lake, f"{state_root}/lake"
        )
        self.to_mart = MartSynchronizer(
            spark, layers.lake, layers.mart, f"{state_root}/mart"
        )

    def start(self, pages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Stream ``api_pages`` rows at trigger interval ``every``, or process the available data and stop if unset."""
        return start(pages, f"{self.state_root}/checkpoint", self.apply, every)

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        """Process one micro-batch through all three layers. Safe to retry after a failure in any of them."""
        self.collector.apply(pages, batch_id)
        self.to_lake.catch_up()
        self.to_mart.catch_up()

    def read_mart(self) -> DataFrame:
        """Read the mart, adding the ``snapshot_hour`` of each day's latest snapshot."""
        latest_snapshots_df = create_local_df(
            self.spark,
            get_latest_snapshot_per_day(self.to_mart.lake.snapshots()),
            SNAPSHOT_KEY_SCHEMA,
        )
        mart_df = self.to_mart.mart.read()
        return mart_df.join(F.broadcast(latest_snapshots_df), "snapshot_date").select(
            *mart_df.columns, "snapshot_hour"
        )
