"""End-to-end scheduled pipeline: run the collect, lake and mart jobs in order.

Each step reads the previous step's stored output and overwrites whole documents or daily partitions,
so a run interrupted at any point can safely be restarted.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from jobmart.functions.times import Snapshot
from jobmart.jobs.collect import collect_snapshot, store_runs
from jobmart.jobs.lake import load_collected_runs, load_raw_snapshot
from jobmart.jobs.mart import refresh_day, refresh_from_lake
from jobmart.sources.lake import Lake
from jobmart.sources.raw import RawStore


@dataclass(frozen=True)
class Layers:
    """Root paths of the raw, lake and mart layers."""

    raw: str
    lake: str
    mart: str

    @classmethod
    def under(cls, root: str) -> "Layers":
        """Build the layer paths as subdirectories of ``root``."""
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/lake", f"{root}/mart")


def run_collection(pages: DataFrame, run_time: datetime, layers: Layers) -> str:
    """Store the runs for ``run_time``, load them into the lake and return the snapshot's lake directory."""
    raw_path = collect_snapshot(pages, run_time, layers.raw)
    run_stamp = run_time.astimezone(UTC).strftime("%Y%m%d%H")
    return load_raw_snapshot(
        pages.sparkSession, raw_path, run_stamp, layers.lake, multi_line=False
    )


def run_all(pages: DataFrame, run_time: datetime, layers: Layers) -> str:
    """Run all three jobs for ``run_time`` and return the day's mart directory.

    The mart uses the day's latest snapshot hour, so rerunning an earlier hour does not roll it back.
    """
    day_folder = run_collection(pages, run_time, layers).rpartition("/")[0]
    return refresh_day(pages.sparkSession, day_folder, layers.mart, "snapshot_hour")


def catch_up_lake(pages: DataFrame, layers: Layers) -> list[Snapshot]:
    """Batch equivalent of ``run_collection`` for every run time in ``pages``. Returns the stored snapshots."""
    previous_commit = RawStore(pages.sparkSession, layers.raw).log.head().number
    snapshots = store_runs(pages, layers.raw).snapshots
    load_collected_runs(pages.sparkSession, layers.raw, layers.lake, previous_commit)
    return snapshots


def catch_up_all(pages: DataFrame, layers: Layers) -> list[Snapshot]:
    """Batch equivalent of ``run_all`` for every run time in ``pages``. Returns the mart's source snapshots."""
    published_snapshots = catch_up_lake(pages, layers)
    return refresh_from_lake(
        Lake(pages.sparkSession, layers.lake), published_snapshots, layers.mart
    )
