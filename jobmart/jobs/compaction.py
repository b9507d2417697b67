"""Lake maintenance: compact the small files that repeated loads leave in a snapshot."""

import logging
import math
from collections import defaultdict
from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.times import Snapshot
from jobmart.runtime import collect_bounded, create_local_df
from jobmart.schemas import (
    LAKE_SCHEMA,
    LONG,
    SNAPSHOT_KEY_SCHEMA,
    STRING,
    concat_schemas,
    make_struct,
)
from jobmart.sources.documents import FileLayoutPlan
from jobmart.sources.files import read_partitioned_paths
from jobmart.sources.lake import Lake

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 2**27

_FILES_SCHEMA = concat_schemas(
    SNAPSHOT_KEY_SCHEMA, make_struct(path=STRING, file=STRING, bytes=LONG)
)
_FILE_SPLITS_SCHEMA = make_struct(file=STRING, start=LONG, bytes=LONG)
_REPORT_SCHEMA = concat_schemas(
    SNAPSHOT_KEY_SCHEMA,
    make_struct(files_before=LONG, bytes_before=LONG, files_after=LONG),
)
_SNAPSHOTS_PER_COMMIT = 64


def _list_files(lake: Lake, snapshots: Collection[Snapshot]) -> DataFrame:
    def read_file_metadata(base_path: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(lake.spark, [], _FILES_SCHEMA)
        files_df = (
            lake.spark.read.format("binaryFile")
            .option("basePath", base_path)
            .load(paths)
        )
        return files_df.selectExpr(
            *SNAPSHOT_KEY_SCHEMA.names,
            "path",
            "_metadata.file_path AS file",
            "length AS bytes",
        )

    return lake.read(snapshots, read_file_metadata)


def _get_snapshot_sizes(
    lake: Lake, snapshots: Collection[Snapshot]
) -> dict[Snapshot, tuple[int, int]]:
    """Return the file count and total size in bytes of each snapshot."""
    totals = (
        _list_files(lake, snapshots)
        .groupBy(*SNAPSHOT_KEY_SCHEMA.names)
        .agg(F.count("*"), F.sum("bytes"))
    )
    return {
        Snapshot(day, hour): (count, size)
        for day, hour, count, size in sorted(collect_bounded(totals))
    }


def _packed(
    lake: Lake, snapshots: Collection[Snapshot], target_bytes: int
) -> FileLayoutPlan:
    """Bin-pack the snapshots' files into buckets, one per compacted output file.

    Each snapshot's files get cumulative byte offsets, with a bucket boundary every ``target_bytes``. A file
    is assigned whole to the bucket containing its start offset, which keeps documents together. A file larger
    than the target is instead hash-distributed across its byte range. Buckets therefore stay under twice the
    target, and only rows in buckets that overlap an oversized file are shuffled. The file listing is collected
    to the driver, where Spark already holds it to plan any read.
    """
    offsets = defaultdict(int)
    buckets = defaultdict(dict)
    shuffle_buckets = set()
    for day, hour, path, file_uri, size in sorted(
        _list_files(lake, snapshots).collect()
    ):
        start, offsets[day, hour] = offsets[day, hour], offsets[day, hour] + size
        buckets[day, hour, start // target_bytes][path] = (file_uri, start, size)
        if size > target_bytes:
            bucket_range = range(
                start // target_bytes, math.ceil((start + size) / target_bytes)
            )
            shuffle_buckets.update((day, hour, bucket_id) for bucket_id in bucket_range)
    shuffle_files = {
        path: split
        for bucket in shuffle_buckets
        for path, split in buckets.pop(bucket, {}).items()
    }

    file_expr, row_index_expr = (
        ("_metadata.file_path", "_metadata.row_index")
        if shuffle_files
        else ("''", "0L")
    )
    shuffle_df = read_partitioned_paths(
        lake.spark, lake.root, list(shuffle_files), LAKE_SCHEMA
    )
    shuffle_df = shuffle_df.selectExpr(
        *LAKE_SCHEMA.names, f"{file_expr} AS file", f"{row_index_expr} AS row_number"
    )
    shuffle_df = shuffle_df.join(
        F.broadcast(
            create_local_df(lake.spark, shuffle_files.values(), _FILE_SPLITS_SCHEMA)
        ),
        "file",
    )
    offset_expr = (
        f"start + IF(bytes > {target_bytes}, pmod(xxhash64(row_number), bytes), 0)"
    )
    whole_files = {bucket: list(paths) for bucket, paths in buckets.items()}
    return FileLayoutPlan(
        whole_files,
        shuffle_df.withColumn("bucket", F.expr(f"({offset_expr}) DIV {target_bytes}")),
    )


def compact_lake(
    spark: SparkSession,
    lake_root: str,
    first_day: date = date.min,
    last_day: date = date.max,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each snapshot in a date range and report its file count before and after.

    Snapshots with no more files than their size requires are skipped. New files replace the old ones only
    if they contain the same rows. Snapshot order within a day is preserved, so the mart job selects the same
    snapshot, and the ledger is updated with each document's new file. If interrupted, rerun the job.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    lake = Lake(spark, lake_root)
    lake.recover()
    snapshots = [
        snapshot
        for snapshot in lake.snapshots()
        if first_day <= snapshot.day <= last_day
    ]
    sizes_before = _get_snapshot_sizes(lake, snapshots)
    to_compact = [
        snapshot
        for snapshot, (count, size) in sizes_before.items()
        if count > math.ceil(size / target_bytes)
    ]
    log.info(
        "Merging the files of %d snapshots out of %d", len(to_compact), len(snapshots)
    )
    for batch in batched(to_compact, _SNAPSHOTS_PER_COMMIT):
        lake.repack(batch, partial(_packed, lake, target_bytes=target_bytes))
    sizes_after = sizes_before | _get_snapshot_sizes(lake, to_compact)
    return create_local_df(
        spark,
        [
            (*snapshot, *sizes_before[snapshot], sizes_after[snapshot][0])
            for snapshot in sizes_before
        ],
        _REPORT_SCHEMA,
    )
