"""Tables with document-level upserts, so that reprocessing one document rewrites little other data.

    snapshot_date=D/snapshot_hour=H/bucket=B/           data files for about a thousand documents
    _ledger/snapshot_date=D/snapshot_hour=H/commit=N/   the documents changed by commit N, and their buckets
    _commits/N.json                                     the manifest of commit N

New documents go to new buckets, and an update rewrites only the bucket recorded in the ledger. A write is
staged in a hidden directory, committed atomically by its manifest, and then installed (moved into place).
If a writer fails between commit and install, readers use the staged files and the next writer completes
the install. Once installed, the table consists of plain partitioned files that any tool can read.
"""

import logging
import math
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobmart.functions.times import Snapshot
from jobmart.runtime import (
    collect_bounded,
    allocate_unique_dir,
    get_parallelism,
    remove_owned_dir,
    run_concurrently,
    splittable,
)
from jobmart.schemas import (
    LONG,
    SNAPSHOT_KEY_SCHEMA,
    STRING,
    concat_schemas,
    make_struct,
)
from jobmart.sources import files
from jobmart.sources.commits import CommitLog, Manifest, SnapshotState

log = logging.getLogger(__name__)

DOCUMENT_KEY = ["source", *SNAPSHOT_KEY_SCHEMA.names]
BUCKET_KEY = [*SNAPSHOT_KEY_SCHEMA.names, "bucket"]

# Reader function that takes a base path and the paths to load under it.
Scan = Callable[[str, list[str]], DataFrame]

_LEDGER_KEY = [*SNAPSHOT_KEY_SCHEMA.names, "commit"]
# A null ``buckets`` value is a tombstone for a deleted document.
_LEDGER_SCHEMA = concat_schemas(
    make_struct(source=STRING, buckets=ArrayType(STRING)),
    SNAPSHOT_KEY_SCHEMA,
    make_struct(commit=LONG),
)
_MAX_BUCKETS_PER_BATCH = 2**20
_MAX_READ_ATTEMPTS = 20


class ChangeSet(NamedTuple):
    """The ``documents`` changed by a range of commits ending at commit ``number``, and their ``rows``."""

    number: int
    documents: DataFrame
    rows: DataFrame


class FileLayoutPlan(NamedTuple):
    """Target file layout for compaction.

    Each output file is built either from a group of ``whole_files``, keyed by day, hour and bucket, or from
    the ``rows`` that share a bucket.
    """

    whole_files: Mapping[tuple, list[str]]
    rows: DataFrame


def _folder(partition: Sequence, keys: Sequence[str] = BUCKET_KEY) -> str:
    return "/".join(
        f"{key}={value}" for key, value in zip(keys, partition, strict=False)
    )


def _bucket_name(pending: Manifest, bucket_id: Column) -> Column:
    return F.concat_ws("-", F.lit(f"c{pending.number}"), bucket_id.cast("string"))


def _parse_bucket_commit(bucket: str) -> int:
    """Extract the commit number from a bucket name."""
    return int(bucket.removeprefix("c").partition("-")[0])


def _repartition_by_bucket(rows: DataFrame) -> DataFrame:
    """Rebalance rows by bucket; a bucket skewed by a very large document is split across tasks."""
    return rows.hint("rebalance", *map(F.col, BUCKET_KEY))


def _sum_checksums(
    checksums: Collection[tuple[Snapshot, tuple]],
) -> tuple[Counter, Counter]:
    """Aggregate partial checksums into a row count and a sum of row hashes per snapshot."""
    row_counts, hash_sums = Counter(), Counter()
    for snapshot, (count, hash_sum) in checksums:
        row_counts[snapshot] += count
        hash_sums[snapshot] += int(hash_sum or 0)
    return row_counts, hash_sums


def with_tombstones(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Build the document list for ``replace_documents``, with a tombstone for each document in ``previous_df``.

    The tombstone has no effect if the document is also in ``current_df``.
    """
    return current_df.selectExpr(*DOCUMENT_KEY, "false AS withdrawn").union(
        previous_df.selectExpr(*DOCUMENT_KEY, "true")
    )


class DocumentTable:
    """A table partitioned by snapshot, in which the SQL expression ``source`` identifies each row's document.

    Writers are serialized to prevent lost updates. This requires a file system with exclusive file
    creation, such as HDFS; on a plain object store, run one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        file_format: str = "parquet",
        source: str = "source",
        documents_per_bucket: int = 1_024,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.source = source
        self.documents_per_bucket = documents_per_bucket
        self.log = CommitLog(spark, self.root)
        self._stored_schema = concat_schemas(schema, make_struct(bucket=STRING))
        self._options = {"compression": "zstd"} if file_format == "parquet" else {}

    def folder(self, snapshot: Snapshot) -> str:
        """Return the partition directory of a snapshot."""
        return f"{self.root}/{_folder(snapshot)}"

    def snapshots(self) -> list[Snapshot]:
        """Return the published snapshots, including empty ones, oldest first."""
        return self._published(self.log.head())

    def read(
        self, snapshots: Collection[Snapshot] | None = None, scan: Scan | None = None
    ) -> DataFrame:
        """Read the whole table or the given snapshots as of a single commit.

        If a later commit replaces any of the files before they are read, the read fails. It never
        returns a partial commit.
        """

        def get_partition_dirs(head: Manifest) -> list[str]:
            return [
                _folder(snapshot)
                for snapshot in (
                    self._published(head) if snapshots is None else snapshots
                )
            ]

        return self._as_of_one_commit(
            lambda head: self._scan(head, get_partition_dirs(head), scan or self._rows)
        )

    def documents(self, snapshots: Collection[Snapshot]) -> DataFrame:
        """Return the documents in the given snapshots, each with the ``buckets`` that contain its rows."""
        return self._as_of_one_commit(partial(self._ledger, snapshots=snapshots)).where(
            "buckets IS NOT NULL"
        )

    def changes(self, after: int, scan: Scan | None = None) -> ChangeSet:
        """Return changes made by ``replace_documents`` since commit ``after``, scanning only the affected buckets."""

        def build_change_set(head: Manifest) -> ChangeSet:
            changed_snapshots = head.changed_after(after)
            entries = self._ledger(head, changed_snapshots, after)
            existing_snapshots = [
                snapshot
                for snapshot in changed_snapshots
                if head.snapshots[snapshot].since <= after
            ]
            new_dirs = [
                _folder(snapshot)
                for snapshot in changed_snapshots
                if snapshot not in existing_snapshots
            ]
            rewritten_dirs = []
            for partition in (
                self._buckets(self._ledger(head, existing_snapshots, after), "buckets")
                if existing_snapshots
                else ()
            ):
                (
                    new_dirs
                    if _parse_bucket_commit(partition.bucket) > after
                    else rewritten_dirs
                ).append(_folder(partition))
            rows = self._scan(head, new_dirs, scan or self._rows)
            if rewritten_dirs:
                rewritten_df = self._scan(head, rewritten_dirs, scan or self._rows)
                rows = rows.unionByName(
                    rewritten_df.join(splittable(entries), DOCUMENT_KEY, "left_semi")
                )
            return ChangeSet(
                head.number,
                entries.selectExpr(*DOCUMENT_KEY, "buckets IS NULL AS withdrawn"),
                rows,
            )

        return self._as_of_one_commit(build_change_set)

    def replace_documents(
        self, rows: DataFrame, documents: DataFrame
    ) -> list[Snapshot]:
        """Upsert documents, replacing their contents with ``rows``, and return the changed snapshots.

        ``documents`` must list the ``source`` and snapshot of every row, plus any documents with no rows.
        Unlisted documents are unchanged. A document marked ``withdrawn`` is deleted from its snapshot,
        and deleting the last document unpublishes the snapshot.
        """
        withdrawn = (
            F.min("withdrawn") if "withdrawn" in documents.columns else F.lit(False)
        )
        documents = (
            documents.dropna(subset=DOCUMENT_KEY)
            .groupBy(*DOCUMENT_KEY)
            .agg(withdrawn.alias("withdrawn"))
        )
        upsert_counts = self._per_snapshot(documents, "count_if(NOT withdrawn)")
        if not upsert_counts:
            return []
        with self._writing() as pending:
            bucket = self._new_bucket(pending, max(upsert_counts.values()))
            rows = self._with_source(rows.select(*self.schema.names)).withColumn(
                "bucket", bucket
            )
            entries = documents.where("NOT withdrawn").withColumn(
                "buckets", F.array(bucket)
            )
            matched_df = self._known(
                pending, documents, pending.snapshots.keys() & upsert_counts
            )
            matched_counts, replaced_dirs = (
                self._per_snapshot(matched_df, "count(*)") if matched_df else {}
            ), []
            if matched_counts:
                # Existing documents keep their bucket, so the bucket's unchanged documents must be rewritten too.
                bucket = F.coalesce(F.array_min("earlier"), bucket)
                replaced_dirs = [
                    _folder(partition)
                    for partition in self._buckets(matched_df, "earlier")
                ]
                existing_df = self._with_source(
                    self._scan(self.log.head(), replaced_dirs, self._bucketed)
                )
                rows = (
                    rows.join(matched_df, DOCUMENT_KEY, "left")
                    .withColumn("bucket", bucket)
                    .drop("earlier")
                )
                rows = rows.unionByName(
                    existing_df.join(matched_df, DOCUMENT_KEY, "left_anti")
                )
                entries = documents.join(matched_df, DOCUMENT_KEY, "left").where(
                    "earlier IS NOT NULL OR NOT withdrawn"
                )
                entries = entries.withColumn(
                    "buckets", F.when(~F.col("withdrawn"), F.array(bucket))
                )
            steps = partial(
                self._stage_rows, rows=_repartition_by_bucket(rows)
            ), partial(self._stage_ledger, entries=entries)
            run_concurrently(self.spark, lambda step: step(pending), steps)

            states = {}
            for snapshot, count in upsert_counts.items():
                if count or snapshot in matched_counts:
                    state = pending.snapshots.get(
                        snapshot, SnapshotState(since=pending.number)
                    )
                    document_count = (
                        state.documents + count - matched_counts.get(snapshot, 0)
                    )
                    states[snapshot] = state._replace(
                        documents=document_count, withdrawn=not document_count
                    )
            if states:
                self._commit(pending, states, replaced_dirs)
            return sorted(states)

    def publish(
        self,
        rows: DataFrame,
        snapshots: Collection[Snapshot],
        bucket: Column | None = None,
    ) -> None:
        """Overwrite the given snapshots with ``rows``; a snapshot that receives no rows is published empty.

        Use this to import whole snapshots. ``bucket`` optionally controls which rows are stored together.
        """
        if not snapshots:
            return
        rows = self._with_source(rows)
        with self._writing() as pending:
            if bucket is None:
                max_documents = max(
                    self._per_snapshot(rows, "count(DISTINCT source)").values(),
                    default=1,
                )
                bucket_name = self._new_bucket(pending, max_documents)
            else:
                bucket_name = _bucket_name(pending, bucket)
            self._stage_rows(
                pending, _repartition_by_bucket(rows.withColumn("bucket", bucket_name))
            )
            entries = self._entries_of(self._staged_rows(pending))
            self._stage_ledger(pending, entries)
            counts = self._per_snapshot(entries, "count(*)")
            states = {
                snapshot: SnapshotState(counts.get(snapshot, 0), since=pending.number)
                for snapshot in snapshots
            }
            if unexpected := counts.keys() - states.keys():
                raise ValueError(
                    f"Some rows belong to other snapshots than those to be published: {sorted(unexpected)}"
                )
            self._commit(
                pending,
                states,
                [
                    _folder(snapshot)
                    for snapshot in snapshots
                    if snapshot in pending.snapshots
                ],
            )

    def repack(
        self,
        snapshots: Collection[Snapshot],
        plan_layout: Callable[[Collection[Snapshot]], FileLayoutPlan | DataFrame],
    ) -> None:
        """Compact the given snapshots into one file per ``bucket`` assigned by ``plan_layout``.

        Rows are shuffled by bucket, whereas the ``whole_files`` of a ``FileLayoutPlan`` are merged without a shuffle.
        ``plan_layout`` runs under the write lease. If the new files do not contain the same rows as the old
        ones, ``ValueError`` is raised and the old files are kept. The snapshots are not marked as changed.
        """
        with self._writing() as pending:
            layout = plan_layout(snapshots)
            whole_files, rows = (
                layout if isinstance(layout, FileLayoutPlan) else ({}, layout)
            )
            rows = rows.withColumn("bucket", _bucket_name(pending, F.col("bucket")))
            self._stage_rows(pending, rows.repartition(*BUCKET_KEY))
            merge_files = partial(self._stage_merged, pending)
            merged_checksums = run_concurrently(
                self.spark,
                merge_files,
                whole_files.items(),
                get_parallelism(self.spark),
            )
            unmerged_df = self._rows(
                self.root, self._other_files(snapshots, whole_files)
            )
            staged_df = self._staged_rows(pending)
            expected_checksums = [
                *merged_checksums,
                *self._per_snapshot(unmerged_df, self._checksum()).items(),
            ]
            if _sum_checksums(
                self._per_snapshot(staged_df, self._checksum()).items()
            ) != _sum_checksums(expected_checksums):
                raise ValueError(
                    f"The repacked files of {self.root} do not hold the same rows as the old ones"
                )
            self._stage_ledger(pending, self._entries_of(staged_df))
            self._commit(pending, {}, [_folder(snapshot) for snapshot in snapshots])

    def recover(self) -> None:
        """Finish installing the latest commit if it was interrupted. Every write also does this first."""
        if not self.log.head().installed:
            with self._writing():
                pass

    def _published(self, head: Manifest) -> list[Snapshot]:
        """Return the published snapshots, listing partitions for externally written tables with no manifest."""
        if head.number:
            return head.published()
        partitions = files.PartitionedTable(
            self.spark, self.root, self.schema, SNAPSHOT_KEY_SCHEMA.names
        ).partitions()
        return sorted(Snapshot.from_text(*partition) for partition in partitions)

    def _with_source(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("source", F.expr(self.source))

    def _bucketed(self, base: str, paths: list[str]) -> DataFrame:
        return files.read_partitioned_paths(
            self.spark, base, paths, self._stored_schema, self.file_format
        )

    def _rows(self, base: str, paths: list[str]) -> DataFrame:
        return self._bucketed(base, paths).select(*self.schema.names)

    def _as_of_one_commit[T](self, plan_read: Callable[[Manifest], T]) -> T:
        """Plan a read, retrying if a commit is made or installed concurrently."""
        for _ in range(_MAX_READ_ATTEMPTS):
            head = self.log.head()
            staged_files = self._staged_files(head)
            try:
                result = plan_read(head)
            except AnalysisException:
                if (self.log.head(), self._staged_files(head)) == (head, staged_files):
                    raise
            else:
                if (self.log.head(), self._staged_files(head)) == (head, staged_files):
                    return result
        raise TimeoutError(f"{self.root} changes faster than it can be listed")

    def _staged_files(self, head: Manifest) -> list[str]:
        patterns = () if head.installed else ("*/*/*/part-*", "_ledger/*/*/*/part-*")
        return [
            path
            for pattern in patterns
            for path in files.matching(
                self.spark, f"{self.root}/{head.stage}/{pattern}"
            )
        ]

    def _scan(self, head: Manifest, partition_dirs: list[str], scan: Scan) -> DataFrame:
        """Read the given partition directories, using staged files for any data that is not yet installed."""
        if head.installed:
            paths = (f"{self.root}/{directory}" for directory in partition_dirs)
            return scan(
                self.root, [path for path in paths if files.exists(self.spark, path)]
            )
        staging_dir = f"{self.root}/{head.stage}"
        replaced_prefixes = tuple(f"{directory}/" for directory in head.replaced)
        stored_files = {
            name
            for name in files.list_data_files(self.spark, self.root, partition_dirs)
            if not name.startswith(replaced_prefixes)
        }
        staged_files = (
            set(files.list_data_files(self.spark, staging_dir, partition_dirs))
            - stored_files
        )
        locations = ((self.root, stored_files), (staging_dir, staged_files))
        return reduce(
            DataFrame.unionByName,
            (
                scan(base, [f"{base}/{name}" for name in names])
                for base, names in locations
            ),
        )

    def _ledger(
        self, head: Manifest, snapshots: Collection[Snapshot], after: int = 0
    ) -> DataFrame:
        """Return the latest ledger entry per document in the given snapshots, from commits later than ``after``."""
        ledger_dirs = []
        for snapshot in head.snapshots.keys() & snapshots:
            names = files.list_directory(
                self.spark, f"{self.root}/_ledger/{_folder(snapshot)}"
            )
            commits = {head.number, *(int(name.partition("=")[2]) for name in names)}
            min_commit = max(head.snapshots[snapshot].since, after + 1)
            ledger_dirs += [
                f"_ledger/{_folder((*snapshot, commit), _LEDGER_KEY)}"
                for commit in commits
                if commit >= min_commit
            ]
        entries = self._scan(head, ledger_dirs, self._entries)
        return entries.groupBy(*DOCUMENT_KEY).agg(
            F.max_by("buckets", "commit").alias("buckets")
        )

    def _entries(self, base: str, paths: list[str]) -> DataFrame:
        return files.read_partitioned_paths(
            self.spark, f"{base}/_ledger", paths, _LEDGER_SCHEMA
        )

    @staticmethod
    def _per_snapshot(rows: DataFrame, agg_expr: str) -> dict:
        aggregated_df = rows.groupBy(*SNAPSHOT_KEY_SCHEMA.names).agg(F.expr(agg_expr))
        return {
            Snapshot(day, hour): value
            for day, hour, value in collect_bounded(aggregated_df)
        }

    @staticmethod
    def _buckets(entries: DataFrame, column: str) -> list:
        partitions_df = entries.select(
            *SNAPSHOT_KEY_SCHEMA.names, F.explode(column).alias("bucket")
        ).distinct()
        return collect_bounded(partitions_df, _MAX_BUCKETS_PER_BATCH)

    def _known(
        self, pending: Manifest, documents: DataFrame, snapshots: Collection[Snapshot]
    ) -> DataFrame | None:
        """Return the ``documents`` already in the given snapshots, with their current buckets as ``earlier``."""
        if not snapshots:
            return None
        matched_df = self.documents(snapshots).join(
            documents, DOCUMENT_KEY, "left_semi"
        )
        matched_df.write.parquet(path := f"{self.root}/{pending.stage}/_work/known")
        return (
            self.spark.read.schema(matched_df.schema)
            .parquet(path)
            .withColumnRenamed("buckets", "earlier")
        )

    def _new_bucket(self, pending: Manifest, document_count: int) -> Column:
        num_buckets = max(math.ceil(document_count / self.documents_per_bucket), 1)
        return _bucket_name(pending, F.pmod(F.xxhash64("source"), F.lit(num_buckets)))

    @contextmanager
    def _writing(self) -> Iterator[Manifest]:
        """Acquire the lease, recover any interrupted commit, and yield the pending manifest for the next one."""
        with self.log.lease():
            head = self.log.head()
            if not head.number and self._published(head):
                raise FileExistsError(
                    f"{self.root} has snapshots but no commit log; publish its rows to a new folder"
                )
            if not head.installed:
                log.warning(
                    "Finishing commit %d of %s, which was cut off",
                    head.number,
                    self.root,
                )
                self._install(head)
            staging_dir = allocate_unique_dir(f"{self.root}/_staged", "commit")
            pending = Manifest(
                head.number + 1,
                head.snapshots,
                staging_dir.removeprefix(f"{self.root}/"),
                installed=False,
            )
            try:
                yield pending
            finally:
                if self.log.head().stage != pending.stage:
                    remove_owned_dir(self.spark, staging_dir)

    def _stage_rows(self, pending: Manifest, rows: DataFrame) -> None:
        self._table_at(f"{self.root}/{pending.stage}").add_files(rows)

    def _checksum(self) -> str:
        hash_args = ", ".join(f"{name}, {name} IS NULL" for name in self.schema.names)
        return f"(count(*), sum(CAST(xxhash64({hash_args}) AS decimal(38, 0))))"

    def _other_files(
        self, snapshots: Collection[Snapshot], whole_files: Mapping[tuple, list[str]]
    ) -> list[str]:
        """Return the snapshots' data files that are not in ``whole_files``.

        Raise ``ValueError`` if ``whole_files`` contains a duplicate or a file outside these snapshots.
        """
        stored_files = Counter(
            files.list_data_files(
                self.spark, self.root, [_folder(snapshot) for snapshot in snapshots]
            )
        )
        depth = len(BUCKET_KEY) + 1
        merged_files = Counter(
            "/".join(path.split("/")[-depth:])
            for paths in whole_files.values()
            for path in paths
        )
        if merged_files - stored_files:
            raise ValueError(
                f"The files to be merged in {self.root} do not hold the same rows as their snapshots"
            )
        return [f"{self.root}/{name}" for name in stored_files - merged_files]

    def _stage_merged(
        self, pending: Manifest, file_group: tuple[tuple, list[str]]
    ) -> tuple[Snapshot, tuple]:
        """Merge a group of files into one staged file, computing their checksum inline to avoid a second scan."""
        (*snapshot, bucket_id), paths = file_group
        output_dir = f"{self.root}/{pending.stage}/{_folder((*snapshot, f'c{pending.number}-{bucket_id}'))}"
        observation = Observation()
        merged_df = (
            self._rows(self.root, paths)
            .coalesce(1)
            .observe(observation, F.expr(self._checksum()).alias("checksum"))
        )
        merged_df.drop(*SNAPSHOT_KEY_SCHEMA.names).write.save(
            output_dir, self.file_format, **self._options
        )
        return Snapshot(*snapshot), observation.get["checksum"]

    def _staged_rows(self, pending: Manifest) -> DataFrame:
        staging_dir = f"{self.root}/{pending.stage}"
        return self._bucketed(
            staging_dir,
            [
                f"{staging_dir}/{day}"
                for day in files.list_directory(self.spark, staging_dir)
            ],
        )

    def _stage_ledger(self, pending: Manifest, entries: DataFrame) -> None:
        ledger_df = entries.withColumn("commit", F.lit(pending.number)).select(
            *_LEDGER_SCHEMA.names
        )
        ledger_df.write.partitionBy(*_LEDGER_KEY).parquet(
            f"{self.root}/{pending.stage}/_ledger"
        )

    def _entries_of(self, rows: DataFrame) -> DataFrame:
        return (
            self._with_source(rows)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("bucket").alias("buckets"))
        )

    def _table_at(self, base: str) -> files.PartitionedTable:
        return files.PartitionedTable(
            self.spark,
            base,
            self._stored_schema,
            BUCKET_KEY,
            self.file_format,
            **self._options,
        )

    def _commit(
        self,
        pending: Manifest,
        states: Mapping[Snapshot, SnapshotState],
        replaced_dirs: list[str],
    ) -> None:
        # Timestamps increase monotonically. Within a commit, a later snapshot hour gets a later timestamp.
        commit_time = max(
            [
                time.time_ns() // 1_000,
                *(state.changed_at + 1 for state in pending.snapshots.values()),
            ]
        )
        updated_states = {
            snapshot: state._replace(
                changed_in=pending.number, changed_at=commit_time + snapshot.hour
            )
            for snapshot, state in states.items()
        }
        manifest = replace(
            pending,
            snapshots={**pending.snapshots, **updated_states},
            replaced=replaced_dirs,
        )
        self.log.add(manifest)
        self._install(manifest)

    def _install(self, manifest: Manifest) -> None:
        """Overwrite replaced partitions from staging with Spark, and move new ones into place. Idempotent."""
        staging_dir = f"{self.root}/{manifest.stage}"
        table = self._table_at(self.root)
        copy_session = (
            files.create_whole_file_session(self.spark)
            if manifest.replaced
            else self.spark
        )

        def read_staged(partition_dirs: list[str]) -> DataFrame:
            paths = [
                f"{staging_dir}/{directory}"
                for directory in partition_dirs
                if files.exists(self.spark, f"{staging_dir}/{directory}")
            ]
            return files.read_partitioned_paths(
                copy_session, staging_dir, paths, self._stored_schema, self.file_format
            )

        def overwrite_snapshot(snapshot_dir: str) -> None:
            writer = (
                read_staged([snapshot_dir])
                .drop(*SNAPSHOT_KEY_SCHEMA.names)
                .write.option("partitionOverwriteMode", "static")
            )
            writer.save(
                f"{self.root}/{snapshot_dir}",
                self.file_format,
                "overwrite",
                "bucket",
                **self._options,
            )

        bucket_dirs = [
            directory for directory in manifest.replaced if "bucket=" in directory
        ]
        table.replace(
            read_staged(bucket_dirs),
            [
                [segment.partition("=")[2] for segment in directory.split("/")]
                for directory in bucket_dirs
            ],
        )
        snapshot_dirs = set(manifest.replaced).difference(bucket_dirs)
        run_concurrently(
            self.spark, overwrite_snapshot, snapshot_dirs, get_parallelism(self.spark)
        )
        files.move_contents(self.spark, staging_dir, self.root, set(manifest.replaced))
        files.move_contents(
            self.spark, f"{staging_dir}/_ledger", f"{self.root}/_ledger"
        )
        # Write a zero-row file for each empty snapshot so that external tools can discover it.
        for snapshot, state in manifest.snapshots.items():
            is_modified = (
                state.changed_in == manifest.number
                or _folder(snapshot) in snapshot_dirs
            )
            if is_modified and not files.list_directory(
                self.spark, self.folder(snapshot)
            ):
                table.write_empty((*snapshot, f"c{manifest.number}-0"))
        self.log.mark_installed(manifest)
        if not remove_owned_dir(self.spark, staging_dir):
            log.warning(
                "%s was left by an earlier run and is no longer needed", staging_dir
            )
