"""Tests for lake commits: reruns, read isolation, concurrent writers and compaction."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobmart import runtime
from jobmart.functions.times import Snapshot
from jobmart.jobs import compaction
from jobmart.jobs.mart import select_day_sources
from jobmart.sources import files
from jobmart.sources.commits import (
    ConsumerCheckpoint,
    CommitLog,
    LeaseLostError,
    Manifest,
)
from jobmart.sources.lake import Lake, DirectoryLakeSource
from tests.support import (
    make_lake_row,
    march_date,
    rows,
    stop_in_mid_swap,
    list_stored_files,
    table,
)

TEN = Snapshot(march_date(11), 10)
NOON = Snapshot(march_date(11), 12)


def load(
    lake: Lake, snapshot: Snapshot = TEN, withdrawn: bool = False, **documents: str
) -> list[Snapshot]:
    """Upsert or withdraw documents by name, each given as a string of space-separated posting IDs."""
    day, hour = snapshot
    document_rows = [
        make_lake_row("", day.day, hour, file_path=name) for name in documents
    ]
    postings = [
        row | {"id": posting_id}
        for row in document_rows
        for posting_id in documents[row["file_path"]].split()
    ]
    dfs = (
        table(lake.spark, "lake_postings", records)
        for records in (postings, document_rows)
    )
    postings_df, documents_df = (
        df.withColumnRenamed("file_path", "source") for df in dfs
    )
    return lake.replace_documents(
        postings_df, documents_df.withColumn("withdrawn", F.lit(withdrawn))
    )


def ids(df) -> str:
    return " ".join(posting_id for (posting_id,) in rows(df, "id"))


def test_new_document_appends_and_rerun_rewrites_one_bucket(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), documents_per_bucket=2)
    load(lake, **{name: name for name in "abcdefgh"})
    files_v1 = list_stored_files(Path(lake.folder(TEN)))
    load(lake, i="i")
    files_v2 = list_stored_files(Path(lake.folder(TEN)))
    load(lake, c="c1 c2")
    files_v3 = list_stored_files(Path(lake.folder(TEN)))

    assert (
        len(files_v1) >= 3
        and files_v1 < files_v2
        and len(files_v2 - files_v3) == len(files_v3 - files_v2) == 1
    )
    assert (
        ids(lake.read())
        == ids(spark.read.parquet(lake.root))
        == "a b c1 c2 d e f g h i"
    )
    changes = lake.changes(after=1)
    assert ids(changes.rows) == "c1 c2 i" and rows(changes.documents, "source") == [
        ("c",),
        ("i",),
    ]
    assert (
        len([path for path in changes.rows.inputFiles() if "_ledger" not in path]) == 2
    )


def test_empty_document_retains_snapshot_until_last_document_is_withdrawn(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    load(lake, full="a", empty="")
    assert load(lake, withdrawn=True, full="") == lake.snapshots() == [TEN]
    assert load(lake, withdrawn=True, full="", unknown="") == []
    load(lake, withdrawn=True, empty="")
    assert lake.snapshots() == [] and ids(spark.read.parquet(lake.root)) == ""


def test_commit_is_atomic_for_readers_at_every_failure_point(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    load(lake, a="a0", b="b0")

    def fail(*_):
        raise RuntimeError("stopped by the test")

    failure_cases = [
        (lambda patch: patch.setattr(CommitLog, "add", fail), "a0 b0"),
        (stop_in_mid_swap, "a1 b0 c1"),
        (lambda patch: patch.setattr(files, "move_contents", fail), "a1 b0 c1"),
        (lambda patch: patch.setattr(CommitLog, "mark_installed", fail), "a1 b0 c1"),
    ]
    for inject_failure, expected_ids in failure_cases:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped by the test"
        ):
            inject_failure(patch)
            load(lake, a="a1", c="c1")
        assert ids(lake.read()) == expected_ids and lake.documents(
            [TEN]
        ).count() == len(expected_ids.split())

    load(lake, d="d2")
    assert ids(lake.read()) == ids(spark.read.parquet(lake.root)) == "a1 b0 c1 d2"
    assert not list((tmp_path / "_staged").iterdir())


def test_concurrent_writes_to_same_bucket_do_not_lose_updates(spark, tmp_path):
    load(Lake(spark, str(tmp_path)), a="a0", b="b0", c="c0")
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda name: load(Lake(spark, str(tmp_path)), **{name: f"{name}1"}),
                "abd",
            )
        )
    assert ids(Lake(spark, str(tmp_path)).read()) == "a1 b1 c0 d1"


def test_expired_lease_is_skipped_and_stale_commit_is_rejected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    files.touch(spark, f"{commit_log.folder}/_lease-0")
    os.utime(f"{commit_log.folder}/_lease-0", (0, 0))
    with commit_log.lease():
        for commit_number in range(1, 7):
            commit_log.add(Manifest(commit_number, stage="alive"))
            assert commit_log.head().number == commit_number
    with pytest.raises(LeaseLostError):
        commit_log.add(Manifest(6, stage="late"))
    assert commit_log.head().stage == "alive"


def test_head_finds_latest_commit_from_any_cached_position(
    spark, tmp_path, monkeypatch
):
    writer, reader = (CommitLog(spark, str(tmp_path)) for _ in range(2))
    for commit_number in range(1, 35):
        writer.add(Manifest(commit_number, stage="_staged/none"))
        assert CommitLog(spark, str(tmp_path)).head().number == commit_number
        if commit_number in (1, 2, 4, 7, 11, 16, 34):
            assert reader.head().number == commit_number
    checked_paths, exists = [], files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda session, path: checked_paths.append(path) or exists(session, path),
    )
    assert reader.head().number == 34 and len(checked_paths) == 3


def test_truncated_checkpoint_falls_back_to_previous_checkpoint(spark, tmp_path):
    checkpoint = ConsumerCheckpoint(spark, str(tmp_path))
    for commit_number in (3, 8, 11):
        checkpoint.move_to(commit_number)
    assert checkpoint.read() == 11
    files.touch(spark, f"{tmp_path}/bookmark-0")
    assert checkpoint.read() == 8


def test_externally_written_lake_is_read_only(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    postings_df = table(spark, "lake_postings", [make_lake_row("a")])
    postings_df.write.partitionBy("snapshot_date", "snapshot_hour").parquet(lake.root)
    with pytest.raises(FileExistsError):
        load(lake, b="b")
    assert not runtime.remove_owned_dir(spark, lake.root) and ids(lake.read()) == "a"


def test_compaction_preserves_rows_mart_sources_and_per_document_reruns(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "job lake"), documents_per_bucket=1)
    next_day = Snapshot(march_date(12), 10)
    load(lake, TEN, a="a a", b="b", c="c", d="d", empty="")
    load(lake, NOON, e="e")
    load(lake, next_day, f="f", g="g", h="h", i="i")
    rows_before = rows(lake.read())
    day_sources = select_day_sources(DirectoryLakeSource(spark, lake.root))
    other_partition_files = [
        list_stored_files(Path(lake.folder(snapshot))) for snapshot in (NOON, next_day)
    ]

    with monkeypatch.context() as patch, pytest.raises(ValueError, match="same rows"):
        deduplicated_df = lake.read([TEN]).distinct().withColumn("bucket", F.lit(0))
        patch.setattr(compaction, "_packed", lambda *_, **__: deduplicated_df)
        compaction.compact_lake(spark, lake.root, last_day=march_date(11))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        stop_in_mid_swap(patch)
        compaction.compact_lake(spark, lake.root, last_day=march_date(11))
    assert rows(lake.read()) == rows_before
    report_df = compaction.compact_lake(spark, lake.root, last_day=march_date(11))

    assert rows(report_df, "snapshot_hour", "files_after") == [(10, 1), (12, 1)]
    assert len(
        list_stored_files(Path(lake.folder(TEN)))
    ) == 1 and not list_stored_files(Path(lake.root, "_staged"))
    assert [
        list_stored_files(Path(lake.folder(snapshot))) for snapshot in (NOON, next_day)
    ] == other_partition_files
    assert (
        rows(lake.read()) == rows_before
        and select_day_sources(DirectoryLakeSource(spark, lake.root)) == day_sources
    )
    assert day_sources[march_date(11)].path == lake.folder(NOON)
    load(lake, TEN, b="b1", empty="z")
    assert ids(spark.read.parquet(lake.folder(TEN))) == "a a b1 c d z"


def test_compaction_respects_target_file_size_with_oversized_document(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    target_bytes = 150_000
    postings_df = spark.range(20_000).selectExpr(
        "string(id) AS id", "sha2(string(id), 256) AS title"
    )
    postings_df = postings_df.withColumn(
        "source", F.expr("IF(int(id) % 2 = 0, 'huge', string(int(id) % 60))")
    )
    template_df = table(spark, "lake_postings", [make_lake_row("")]).drop("id", "title")
    lake.publish(postings_df.join(template_df), [TEN], bucket=F.col("source"))

    (report,) = compaction.compact_lake(
        spark, lake.root, target_bytes=target_bytes
    ).collect()

    file_sizes = [
        path.stat().st_size for path in list_stored_files(Path(lake.folder(TEN)))
    ]
    assert report.files_before == 31 and len(file_sizes) == report.files_after <= -(
        -report.bytes_before // target_bytes
    )
    assert max(file_sizes) < 2 * target_bytes and lake.read().count() == 20_000
    load(lake, huge="last")
    assert lake.read().count() == 10_001


def test_small_files_are_compacted_and_committed_without_shuffle(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    postings_df = spark.range(6_000).selectExpr(
        "string(id) AS id", "sha2(string(id), 256) AS title"
    )
    template_df = table(spark, "lake_postings", [make_lake_row("")]).drop("id", "title")
    lake.publish(
        postings_df.join(template_df).withColumn(
            "source", F.expr("string(int(id) % 12)")
        ),
        [TEN],
        F.col("source"),
    )
    rows_before = rows(lake.read())
    plans = []
    dataframe_cls = type(postings_df)
    original_write = dataframe_cls.write.fget

    def capture_write_plan(df):
        if "title" in df.columns and df.inputFiles():
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    (report,) = compaction.compact_lake(
        spark, lake.root, target_bytes=200_000
    ).collect()

    assert report.files_before == 12 and 1 < report.files_after <= -(
        -report.bytes_before // 200_000
    )
    assert (
        plans
        and not [plan for plan in plans if "Exchange" in plan]
        and rows(lake.read()) == rows_before
    )


def test_compaction_does_not_rescan_input_files_for_checksum(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path))
    records = [
        make_lake_row("a"),
        make_lake_row("a"),
        make_lake_row("b", title=None),
        make_lake_row("c") | {"id": None},
    ]
    postings_df = table(spark, "lake_postings", records).withColumn(
        "source", F.col("id")
    )
    lake.publish(postings_df, [TEN, NOON], F.col("source"))
    rows_before = rows(lake.read())
    old_files = set(lake.read().inputFiles())
    scanned_files = set()
    original_per_snapshot = Lake._per_snapshot

    def capture_scanned_files(df, aggregate):
        scanned_files.update(df.inputFiles())
        return original_per_snapshot(df, aggregate)

    monkeypatch.setattr(Lake, "_per_snapshot", staticmethod(capture_scanned_files))
    report_df = compaction.compact_lake(spark, lake.root)

    assert (
        rows(report_df, "snapshot_hour", "files_after") == [(10, 1), (12, 1)]
        and rows(lake.read()) == rows_before
    )
    assert scanned_files and not scanned_files & old_files


@pytest.mark.parametrize(
    "spoil", [list.pop, lambda paths: paths.append(paths[0])], ids=["lost", "doubled"]
)
def test_repack_rejects_plan_with_missing_or_duplicate_file(spark, tmp_path, spoil):
    lake = Lake(spark, str(tmp_path))
    postings_df = table(
        spark, "lake_postings", [make_lake_row("a"), make_lake_row("b")]
    ).withColumn("source", F.col("id"))
    lake.publish(postings_df, [TEN], F.col("source"))
    compaction_plan = compaction._packed(lake, [TEN], compaction.TARGET_FILE_BYTES)
    spoil(*compaction_plan.whole_files.values())
    with pytest.raises(ValueError, match="same rows"):
        lake.repack([TEN], lambda _: compaction_plan)
    assert ids(lake.read()) == "a b"
