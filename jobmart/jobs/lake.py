"""Lake job: load raw JSON snapshots into flattened Parquet."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.times import Snapshot
from jobmart.operators.flatten import (
    IT_POSTINGS,
    CategoryFilter,
    build_lake,
    get_latest_uploads,
    with_snapshot_keys,
)
from jobmart.operators.snapshots import collect_snapshots
from jobmart.runtime import materialize
from jobmart.sources.documents import DOCUMENT_KEY, with_tombstones
from jobmart.sources.files import replace_table
from jobmart.sources.lake import Lake
from jobmart.sources.raw import RawStore, export_documents, read_documents

log = logging.getLogger(__name__)


def load_raw_snapshot(
    spark: SparkSession,
    raw_path: str,
    run_stamp: str,
    lake_root: str,
    *,
    multi_line: bool = True,
    category: CategoryFilter = IT_POSTINGS,
) -> str:
    """Load the documents at ``raw_path`` into the lake snapshot identified by ``run_stamp``.

    ``raw_path`` is a JSON file or a directory of JSON files; collector output requires
    ``multi_line=False``. Each document's existing rows are replaced, even if it now yields no rows.
    Other documents in the snapshot are unaffected. An invalid run stamp raises ``ValueError``
    before anything is written. Returns the snapshot's lake directory.
    """
    snapshot = Snapshot.from_stamp(run_stamp)
    documents_df = read_documents(spark, raw_path, multi_line=multi_line).withColumns(
        {"snapshot_date": F.lit(snapshot.day), "snapshot_hour": F.lit(snapshot.hour)}
    )
    lake = Lake(spark, lake_root)
    lake.replace_documents(
        build_lake(documents_df, category),
        materialize(documents_df.select(*DOCUMENT_KEY)),
    )
    return lake.folder(snapshot)


def load_collected_runs(
    spark: SparkSession, raw_root: str, lake_root: str, after_commit: int = 0
) -> int:
    """Incrementally apply runs written to or deleted from the raw store since ``after_commit`` to the lake.

    Other documents are unaffected, even within the same snapshots. Returns the last commit number processed.
    """
    changes = RawStore(spark, raw_root).changes(after_commit)
    Lake(spark, lake_root).replace_documents(
        build_lake(changes.rows), changes.documents
    )
    return changes.number


def find_invalid_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return uploads with an invalid run stamp. The input must already have snapshot key columns."""
    return uploads_df.where(F.col("snapshot_date").isNull()).select(
        "path", "run_stamp", "uploaded_at"
    )


def load_uploads(
    uploads_df: DataFrame, raw_root: str, lake_root: str, rejected_path: str
) -> list[Snapshot]:
    """Replay an upload archive: export each document's latest version to raw files, then load the lake.

    Documents with an invalid run stamp are reported at ``rejected_path``. Every snapshot referenced
    by any upload is refreshed, so a document emptied or moved by a rerun leaves no stale rows.
    Returns the refreshed snapshots.
    """
    uploads_df = with_snapshot_keys(uploads_df)
    latest_df = materialize(get_latest_uploads(uploads_df.drop("jobs")))
    if rejected_count := replace_table(
        find_invalid_uploads(latest_df), rejected_path
    ).count():
        log.warning(
            "%d documents have an invalid run stamp; see %s",
            rejected_count,
            rejected_path,
        )

    snapshots = collect_snapshots(uploads_df)
    lake = Lake(uploads_df.sparkSession, lake_root)
    deduped_df = uploads_df.join(
        latest_df.select("path", "uploaded_at"), ["path", "uploaded_at"], "left_semi"
    )
    valid_df = deduped_df.where(F.col("snapshot_date").isNotNull()).withColumnRenamed(
        "path", "source"
    )
    lake_df = build_lake(export_documents(valid_df, snapshots, raw_root))
    sources_df = latest_df.withColumnRenamed("path", "source")
    existing_df = lake.documents(snapshots).join(sources_df, "source", "left_semi")
    lake.replace_documents(lake_df, with_tombstones(sources_df, existing_df))
    return snapshots
