"""Snapshot selection and posting deduplication for the lake.

Each snapshot is a full copy of all open postings and may contain duplicates. When a posting's rows
within a snapshot conflict, each column takes its maximum non-null value.
"""

from collections import defaultdict
from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions import paths
from jobmart.functions.times import Snapshot, snapshot_number
from jobmart.runtime import collect_bounded, create_local_df
from jobmart.schemas import LONG, make_struct


def collect_snapshots(rows: DataFrame) -> list[Snapshot]:
    """Collect the distinct snapshots in ``rows``, oldest first."""
    keys = rows.select("snapshot_date", "snapshot_hour").dropna().distinct()
    return sorted(Snapshot(*row) for row in collect_bounded(keys))


def collect_snapshot_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates in ``rows``, oldest first."""
    return sorted(
        day for (day,) in collect_bounded(rows.select("snapshot_date").distinct())
    )


def get_latest_snapshot_per_day(snapshots: Collection[Snapshot]) -> list[Snapshot]:
    """Return the snapshot with the latest hour for each day."""
    return list({snapshot.day: snapshot for snapshot in sorted(snapshots)}.values())


def in_snapshots(snapshots: Collection[Snapshot]) -> Column:
    """Build a predicate matching ``snapshots``, using literals to enable partition and row group pruning."""
    days_by_hour = defaultdict(list)
    for day, hour in snapshots:
        days_by_hour[hour].append(f"DATE '{day}'")
    predicates = [
        F.expr(f"snapshot_hour = {hour} AND snapshot_date IN ({', '.join(days)})")
        for hour, days in days_by_hour.items()
    ]
    return reduce(or_, predicates) if predicates else F.lit(False)


def get_daily_rows(lake: DataFrame) -> DataFrame:
    """Return the rows of each day's latest snapshot."""
    return lake.where(
        in_snapshots(get_latest_snapshot_per_day(collect_snapshots(lake)))
    )


def get_latest_snapshot(lake: DataFrame, day: date | None = None) -> Snapshot | None:
    """Return the latest snapshot in the lake, optionally restricted to ``day``, or ``None`` if there is none."""
    rows = lake if day is None else lake.where(F.col("snapshot_date") == day)
    return max(collect_snapshots(rows), default=None)


def get_snapshot_rows(lake: DataFrame, snapshot: Snapshot | None = None) -> DataFrame:
    """Return the rows of one snapshot, by default the latest."""
    snapshot = snapshot or get_latest_snapshot(lake)
    return lake.where(in_snapshots([snapshot] if snapshot else []))


def max_aggregates(*columns: str) -> list[Column]:
    """Build aggregates that deduplicate a posting's rows by taking each column's maximum non-null value."""
    return [F.expr(f"max({name}) AS {name}") for name in columns]


def latest_aggregates(*columns: str, snapshot: str = "snapshot") -> list[Column]:
    """Like ``max_aggregates``, but restricted to the rows of each group's latest ``snapshot``.

    Nulls sort first within a struct, so a single ``max`` selects both the snapshot and the value.
    """
    return [
        F.expr(f"max(struct({snapshot}, {name})).{name} AS {name}") for name in columns
    ]


def get_open_postings(
    lake: DataFrame, *columns: str, snapshot: Snapshot | None = None
) -> DataFrame:
    """Return one row per ``id`` in a snapshot, by default the latest, with the maximum of each of ``columns``."""
    return (
        get_snapshot_rows(lake, snapshot)
        .groupBy("id", "snapshot_date")
        .agg(*max_aggregates(*columns))
    )


def get_all_postings(lake: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``id`` in the lake, with ``columns`` as of the latest ``snapshot`` containing it."""
    return (
        lake.withColumn("snapshot", snapshot_number())
        .groupBy("id")
        .agg(*max_aggregates("snapshot"), *latest_aggregates(*columns))
    )


def with_adjacent_snapshots(rows: DataFrame, lake: DataFrame) -> DataFrame:
    """Add the lake's ``previous`` and ``next`` snapshot numbers to ``rows``, joining on ``snapshot``."""
    snapshot_numbers = [snapshot.number for snapshot in collect_snapshots(lake)]
    adjacent_numbers = zip(
        [None, *snapshot_numbers],
        snapshot_numbers,
        [*snapshot_numbers[1:], None],
        strict=False,
    )
    lookup_df = create_local_df(
        lake.sparkSession,
        adjacent_numbers,
        make_struct(previous=LONG, snapshot=LONG, next=LONG),
    )
    return rows.join(F.broadcast(lookup_df), "snapshot")


def get_latest_files(file_listing: DataFrame) -> DataFrame:
    """Return each day's latest Parquet snapshot in a lake file listing, by write time and by snapshot hour.

    ``by_write_time`` is the file written last, at ``written_at``, and ``by_snapshot_hour`` is the file
    collected last. They differ when an earlier snapshot has been rerun. Ties are broken by smallest path,
    and both are null for days without a Parquet file.
    """
    is_parquet = F.col("path").endswith(".parquet")
    file_metadata = file_listing.select(
        paths.day_of_path("path").alias("snapshot_date"),
        F.when(is_parquet, paths.snapshot_file("path")).alias("file"),
        F.when(is_parquet, paths.hour_of_path("path")).alias("hour"),
        F.when(is_parquet, F.unix_micros("modified_at")).alias("written_at"),
    )

    def latest_file_by(column: str) -> Column:
        return F.expr(f"min(IF({column} IS NULL, NULL, struct(-{column}, file))).file")

    return (
        file_metadata.where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count("file").alias("parquet_files"),
            latest_file_by("written_at").alias("by_write_time"),
            latest_file_by("hour").alias("by_snapshot_hour"),
            F.max("written_at").alias("written_at"),
        )
        .withColumn(
            "differs", F.expr("coalesce(by_write_time <> by_snapshot_hour, false)")
        )
    )
