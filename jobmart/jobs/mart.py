"""Mart job: build each daily mart partition from one lake snapshot."""

import logging
from collections.abc import Collection, Mapping
from datetime import date, timedelta
from itertools import batched
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.paths import day_of_folder
from jobmart.functions.times import Snapshot
from jobmart.operators.mart import build_mart
from jobmart.operators.snapshots import (
    in_snapshots,
    get_latest_snapshot_per_day,
    get_latest_files,
    collect_snapshots,
)
from jobmart.runtime import collect_bounded, create_local_df, maybe_repartition
from jobmart.schemas import (
    DATE,
    DAY_KEY_SCHEMA,
    MART_SCHEMA,
    STRING,
    concat_schemas,
    make_struct,
)
from jobmart.sources.files import PartitionedTable
from jobmart.sources.lake import Lake, LakeFileSource, DirectoryLakeSource
from jobmart.sources.mart import Mart

log = logging.getLogger(__name__)

# Ordering used to select each day's latest snapshot; see ``get_latest_files``.
NewestBy = Literal["write_time", "snapshot_hour"]

_DAYS_PER_COMMIT = 31


class DaySource(NamedTuple):
    """The path of a day's selected lake snapshot and the last write time of that day's files."""

    path: str | None
    written_at: int | None


def select_day_sources(
    lake: LakeFileSource, newest_by: NewestBy = "write_time"
) -> dict[date, DaySource]:
    """Select the source snapshot for each day in the lake. The path is ``None`` if a day has no Parquet file."""
    latest_files_df = get_latest_files(lake.listing()).select(
        "snapshot_date", f"by_{newest_by}", "written_at"
    )
    return {
        day: DaySource(*source)
        for day, *source in sorted(collect_bounded(latest_files_df))
    }


def _paths(sources: Mapping[date, DaySource]) -> dict[date, str]:
    return {day: source.path for day, source in sources.items() if source.path}


def overwrite_mart_days(
    lake_df: DataFrame, days: Collection[date], mart_root: str
) -> None:
    """Build the mart from ``lake_df`` and overwrite the partitions for ``days`` in one Spark job."""
    Mart(lake_df.sparkSession, mart_root).replace_days(
        build_mart(maybe_repartition(lake_df)), days
    )


def refresh_day(
    spark: SparkSession,
    lake_folder: str,
    mart_root: str,
    newest_by: NewestBy = "write_time",
) -> str:
    """Rebuild one day's mart partition from the latest snapshot in ``lake_folder``.

    Raises ``ValueError`` if the path is not provided or contains no date, and ``FileNotFoundError``
    if the directory has no Parquet file. Returns the mart partition's directory.
    """
    if not lake_folder:
        raise ValueError("The day's lake folder is required")
    day = day_of_folder(lake_folder)
    lake = DirectoryLakeSource(spark, lake_folder)
    path = _paths(select_day_sources(lake, newest_by)).get(day)
    if path is None:
        raise FileNotFoundError(f"No Parquet snapshot in {lake_folder}")
    log.info("Building the mart of %s from %s", day, path)
    overwrite_mart_days(lake.rows({day: path}), [day], mart_root)
    return Mart(spark, mart_root).folder((day,))


def refresh_all_days(
    lake: LakeFileSource, mart_root: str, newest_by: NewestBy = "write_time"
) -> list[date]:
    """Rebuild the mart partition for every day that has a Parquet file, and return the rebuilt days."""
    paths = _paths(select_day_sources(lake, newest_by))
    overwrite_mart_days(lake.rows(paths), paths, mart_root)
    return list(paths)


def refresh_from_lake(
    lake: Lake, published_snapshots: Collection[Snapshot], mart_root: str
) -> list[Snapshot]:
    """Rebuild the mart partition for each day in ``published_snapshots`` from its latest stored hour.

    Returns the snapshots used to build those partitions.
    """
    days = {snapshot.day for snapshot in published_snapshots}
    latest_snapshots = get_latest_snapshot_per_day(
        [snapshot for snapshot in lake.snapshots() if snapshot.day in days]
    )
    overwrite_mart_days(lake.read(latest_snapshots), days, mart_root)
    return latest_snapshots


def refresh_with_incomplete_postings(lake_df: DataFrame, mart_root: str) -> DataFrame:
    """Write a mart that retains postings with null arrays, and return the rows of the written partitions."""
    latest_snapshots = get_latest_snapshot_per_day(collect_snapshots(lake_df))
    mart_df = build_mart(
        maybe_repartition(lake_df.where(in_snapshots(latest_snapshots))),
        keep_incomplete=True,
    )
    schema = concat_schemas(MART_SCHEMA, mart_df.select("incomplete").schema)
    mart = PartitionedTable(
        lake_df.sparkSession, mart_root, schema, DAY_KEY_SCHEMA.names
    )
    partitions = [(snapshot.day,) for snapshot in latest_snapshots]
    mart.replace(mart_df, partitions)
    return mart.read(partitions)


def backfill(
    spark: SparkSession,
    lake: LakeFileSource,
    mart_root: str,
    first_day: date,
    last_day: date | None = None,
    *,
    newest_by: NewestBy = "write_time",
    force: bool = False,
) -> DataFrame:
    """Backfill the mart over an inclusive date range and return a per-day report.

    ``last_day`` defaults to the latest day in the lake. A day without a Parquet file is reported as
    ``failed`` and its existing partition is left unchanged. Days are committed in month-sized
    batches, and a restart skips those already built from the same files unless ``force`` is set.
    """
    sources = select_day_sources(lake, newest_by)
    last_day = last_day or max(sources, default=date.min)
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    paths = _paths({day: sources[day] for day in days if day in sources})
    if missing_days := [str(day) for day in days if day not in paths]:
        log.warning("No Parquet snapshot for %s", ", ".join(missing_days))

    mart = Mart(spark, mart_root)
    pending_days = [
        day for day in paths if force or not mart.is_built((day,), repr(sources[day]))
    ]
    for batch in batched(pending_days, _DAYS_PER_COMMIT):
        overwrite_mart_days(
            lake.rows({day: paths[day] for day in batch}), batch, mart_root
        )
        for day in batch:
            mart.mark_built((day,), repr(sources[day]))

    calendar_df = create_local_df(
        spark,
        [(day, paths.get(day)) for day in days],
        make_struct(snapshot_date=DATE, source_path=STRING),
    )
    return _build_backfill_report(calendar_df, lake.rows(paths), mart.read_days(paths))


def _build_backfill_report(
    calendar_df: DataFrame, lake_df: DataFrame, mart_df: DataFrame
) -> DataFrame:
    lake_counts_df = lake_df.groupBy("snapshot_date").agg(
        F.count("*").alias("lake_rows")
    )
    mart_counts_df = mart_df.groupBy("snapshot_date").agg(
        F.count("*").alias("mart_rows"), F.count_distinct("id").alias("postings")
    )
    count_columns = ("lake_rows", "mart_rows", "postings")
    return (
        calendar_df.join(lake_counts_df, "snapshot_date", "left")
        .join(mart_counts_df, "snapshot_date", "left")
        .selectExpr(
            "snapshot_date",
            """CASE WHEN source_path IS NULL THEN 'failed'
                    WHEN mart_rows IS NULL THEN 'empty'
                    ELSE 'built' END AS outcome""",
            "source_path",
            *(
                f"IF(source_path IS NULL, NULL, coalesce({name}, 0)) AS {name}"
                for name in count_columns
            ),
        )
    )
