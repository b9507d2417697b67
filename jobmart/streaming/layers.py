"""Incremental updates to the lake and the mart as documents and snapshots arrive."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmart.jobs.lake import find_invalid_uploads
from jobmart.jobs.mart import overwrite_mart_days
from jobmart.operators.flatten import build_lake, get_latest_uploads, with_snapshot_keys
from jobmart.operators.snapshots import (
    in_snapshots,
    get_latest_snapshot_per_day,
    collect_snapshots,
)
from jobmart.schemas import (
    LAKE_ROW_SCHEMA,
    SNAPSHOT_KEY_SCHEMA,
    STRING,
    TIMESTAMP,
    concat_schemas,
    make_struct,
)
from jobmart.sources import files
from jobmart.sources.commits import ConsumerCheckpoint
from jobmart.sources.documents import with_tombstones
from jobmart.sources.lake import Lake
from jobmart.sources.mart import Mart
from jobmart.sources.state import StateTable
from jobmart.streaming.runner import cached, start_polling_stream, start

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = concat_schemas(
    make_struct(path=STRING, run_stamp=STRING, uploaded_at=TIMESTAMP),
    SNAPSHOT_KEY_SCHEMA,
)


class LakeUpdater:
    """Publishes raw uploads to the lake, handling out-of-order arrival.

    A ledger tracks the latest upload for each path. A newer upload replaces the previous one's
    rows, even if it is empty or has an invalid run stamp; an older upload is ignored.
    New documents are written to new files, and a rerun rewrites only the affected bucket.
    """

    def __init__(self, spark: SparkSession, lake_root: str, state_root: str):
        self.spark, self.state_root = spark, state_root
        self.lake = Lake(spark, lake_root)
        self.ledger = StateTable(spark, f"{state_root}/ledger", _LEDGER_SCHEMA, "path")

    def start(self, uploads: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over ``raw_snapshots`` rows."""
        return start(uploads, f"{self.state_root}/checkpoint", self.apply, every)

    def rejected(self) -> DataFrame:
        """Return the documents excluded from the lake because of an invalid run stamp."""
        return find_invalid_uploads(self.ledger.read())

    def apply(self, uploads: DataFrame, _: int) -> None:
        """Process one micro-batch. The ledger is updated last, so an interrupted batch is reprocessed."""
        ledger_df = self.ledger.covering(uploads)
        new_uploads_df = (
            with_snapshot_keys(get_latest_uploads(uploads))
            .join(
                ledger_df.selectExpr("path", "uploaded_at AS published_at"),
                "path",
                "left",
            )
            .where("published_at IS NULL OR uploaded_at > published_at")
        )
        with cached(new_uploads_df):
            ledger_updates_df = new_uploads_df.select(*_LEDGER_SCHEMA.names)
            valid_df = new_uploads_df.where(
                F.col("snapshot_date").isNotNull()
            ).withColumnRenamed("path", "source")
            superseded_df = ledger_df.join(
                ledger_updates_df, "path", "left_semi"
            ).withColumnRenamed("path", "source")
            self.lake.replace_documents(
                build_lake(valid_df), with_tombstones(valid_df, superseded_df)
            )
            if rejected_count := find_invalid_uploads(ledger_updates_df).count():
                log.warning(
                    "Rejected %d documents with an invalid run stamp", rejected_count
                )
            self.ledger.upsert(ledger_updates_df)


class MartSynchronizer:
    """Keeps each mart partition in sync with that day's latest snapshot in a ``Lake``, using the lake's manifest."""

    def __init__(
        self, spark: SparkSession, lake_root: str, mart_root: str, state_root: str
    ):
        self.lake = Lake(spark, lake_root)
        self.mart = Mart(spark, mart_root)
        self.bookmark = ConsumerCheckpoint(spark, state_root)

    def catch_up(self) -> list[date]:
        """Rebuild and return the days whose latest snapshot was modified or replaced by another.

        A day with no remaining snapshots is cleared. After a restart, days already rebuilt are skipped.
        """
        last_commit = self.bookmark.read()
        if not self.lake.log.has_commit(last_commit + 1):
            return []
        head = self.lake.log.head()
        latest_by_day = {
            snapshot.day: snapshot
            for snapshot in get_latest_snapshot_per_day(head.published())
        }
        source_versions = {
            day: repr(
                (latest_by_day[day], head.snapshots[latest_by_day[day]].changed_at)
                if day in latest_by_day
                else None
            )
            for day, _ in head.changed_after(last_commit)
        }
        stale_days = [
            day
            for day, version in source_versions.items()
            if not self.mart.is_built((day,), version)
        ]
        overwrite_mart_days(
            self.lake.read(
                [latest_by_day[day] for day in stale_days if day in latest_by_day]
            ),
            stale_days,
            self.mart.root,
        )
        for day in stale_days:
            self.mart.mark_built((day,), source_versions[day])
        self.bookmark.move_to(head.number)
        return stale_days


def start_mart_updates(
    spark: SparkSession,
    lake_path: str,
    mart_root: str,
    checkpoint: str,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that keeps each mart partition in sync with that day's latest snapshot in a Parquet lake.

    A micro-batch only serves as a change notification. If a changed snapshot is the latest of its day, it is
    reread in full, so partial arrivals and rewrites converge to the correct result and late, older snapshots
    have no effect. A ``Lake`` is tracked through its commit log, so an empty snapshot clears its day. For
    any other Parquet table, changed snapshots are detected from the rows in new files.
    """
    schema = concat_schemas(LAKE_ROW_SCHEMA, SNAPSHOT_KEY_SCHEMA)
    synchronizer = MartSynchronizer(spark, lake_path, mart_root, checkpoint)

    def uses_commit_log() -> bool:
        return not files.exists(spark, lake_path) or files.exists(
            spark, synchronizer.lake.log.folder
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if uses_commit_log():
            synchronizer.catch_up()
            return
        changed_snapshots = collect_snapshots(batch_df)
        days = [snapshot.day for snapshot in changed_snapshots]
        lake_df = files.read_parquet(spark, lake_path, schema).where(
            F.col("snapshot_date").isin(days)
        )
        snapshots_to_load = set(
            get_latest_snapshot_per_day(collect_snapshots(lake_df))
        ).intersection(changed_snapshots)
        overwrite_mart_days(
            lake_df.where(in_snapshots(snapshots_to_load)),
            [snapshot.day for snapshot in snapshots_to_load],
            mart_root,
        )

    if uses_commit_log():
        return start_polling_stream(spark, checkpoint, synchronizer.catch_up, every)
    stream_df = files.stream_parquet(spark, lake_path, schema, max_files_per_batch)
    return start(
        stream_df.select(*SNAPSHOT_KEY_SCHEMA.names), checkpoint, process_batch, every
    )
