"""Table commit log: sequentially numbered manifests and a lease that serializes writers."""

import json
import threading
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from jobmart.functions.times import Snapshot
from jobmart.runtime import resolve
from jobmart.sources import files

# Lease timeout. A live writer renews several times per period; a killed writer's lease expires after it.
LEASE_SECONDS = 60.0
_POLL_SECONDS = 0.2


class SnapshotState(NamedTuple):
    """Per-snapshot metadata stored in a manifest."""

    # Number of documents in the snapshot, including documents with no rows.
    documents: int = 0
    # True if the last document was deleted, in which case the snapshot is no longer published.
    withdrawn: bool = False
    # The commit that created or last fully overwrote the snapshot. Earlier ledger entries are ignored.
    since: int = 0
    # The commit that last changed the snapshot's rows, and its timestamp in epoch microseconds.
    changed_in: int = 0
    changed_at: int = 0


@dataclass(frozen=True)
class Manifest:
    """The state of a table as of one commit.

    Until the commit is ``installed``, its files are in the staging directory ``stage``, and the directories
    listed in ``replaced`` must not be read. Both are relative to the table root.
    """

    number: int = 0
    snapshots: Mapping[Snapshot, SnapshotState] = field(default_factory=dict)
    stage: str = ""
    replaced: Sequence[str] = ()
    installed: bool = True

    def published(self) -> list[Snapshot]:
        """Return the snapshots that have not been withdrawn, including empty ones, oldest first."""
        return sorted(
            snapshot
            for snapshot, state in self.snapshots.items()
            if not state.withdrawn
        )

    def changed_after(self, commit_number: int) -> list[Snapshot]:
        """Return the snapshots whose rows or documents changed after commit ``commit_number``."""
        return sorted(
            snapshot
            for snapshot, state in self.snapshots.items()
            if state.changed_in > commit_number
        )


class LeaseLostError(RuntimeError):
    """Another writer committed after this writer's lease expired. Nothing was changed; retry the write."""


class CommitLog:
    """The manifests of the table at ``root``. The latest manifest defines the current table state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.folder = f"{root}/_commits"
        self._seen = 0

    def has_commit(self, commit_number: int) -> bool:
        """Check whether a commit exists, using a single lookup. Commits are numbered from 1 without gaps."""
        return commit_number > 0 and files.exists(
            self.spark, self._manifest(commit_number)
        )

    def head(self) -> Manifest:
        """Return the latest manifest, using exponential search from the last one seen instead of listing the log."""
        latest = self._seen if self.has_commit(self._seen) else 0
        step = 1
        while self.has_commit(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step if self.has_commit(latest + step) else 0
        self._seen = latest
        if not latest:
            return Manifest()
        payload = json.loads(files.read_text(self.spark, self._manifest(latest)))
        snapshots = {
            Snapshot(
                date.fromisoformat(state.pop("day")), state.pop("hour")
            ): SnapshotState(**state)
            for state in payload["snapshots"]
        }
        installed = files.exists(self.spark, self._marker(latest))
        return Manifest(
            latest, snapshots, payload["stage"], payload["replaced"], installed
        )

    def add(self, manifest: Manifest) -> None:
        """Commit by renaming a fully written manifest into the log. Fail if the commit number already exists."""
        snapshots = [
            {"day": str(day), "hour": hour, **state._asdict()}
            for (day, hour), state in manifest.snapshots.items()
        ]
        temp_path = f"{self.root}/{manifest.stage}/_manifest.json"
        text = json.dumps(
            {
                "stage": manifest.stage,
                "replaced": manifest.replaced,
                "snapshots": snapshots,
            }
        )
        files.write_text(self.spark, temp_path, text)
        if not files.rename_if_absent(
            self.spark, temp_path, self._manifest(manifest.number)
        ):
            raise LeaseLostError(f"{self.root} already has a commit {manifest.number}")

    def mark_installed(self, manifest: Manifest) -> None:
        """Record that all of a commit's files are in their final locations."""
        files.touch(self.spark, self._marker(manifest.number))

    @contextmanager
    def lease(self) -> Iterator[None]:
        """Block until the exclusive write lease is acquired, and hold it for the duration of the context."""
        attempt = 0
        while not files.create_if_absent(
            self.spark, path := f"{self.folder}/_lease-{attempt}"
        ):
            if files.age(self.spark, path) > LEASE_SECONDS:
                attempt += 1
            else:
                time.sleep(_POLL_SECONDS)
        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(LEASE_SECONDS / 6):
                files.touch(self.spark, path)

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
            file_system, lease_path = resolve(self.spark, path)
            file_system.delete(lease_path, False)

    def _manifest(self, commit_number: int) -> str:
        return f"{self.folder}/{commit_number:010}.json"

    def _marker(self, commit_number: int) -> str:
        return f"{self.folder}/_installed/{commit_number:010}"


class ConsumerCheckpoint:
    """Tracks the number of the last commit processed by a consumer.

    Writes alternate between two files, so an interrupted write leaves the previous checkpoint intact.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self.spark = spark
        self._paths = [f"{checkpoint_dir}/bookmark-{slot}" for slot in range(2)]

    def read(self) -> int:
        return max(map(self._number, self._paths))

    def move_to(self, commit_number: int) -> None:
        files.write_text(
            self.spark, min(self._paths, key=self._number), str(commit_number)
        )

    def _number(self, path: str) -> int:
        return int(
            files.exists(self.spark, path) and files.read_text(self.spark, path) or 0
        )
