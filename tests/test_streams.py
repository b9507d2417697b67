"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import json
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobmart.functions.times import Snapshot
from jobmart.jobs.collect import store_runs
from jobmart.jobs.lake import load_raw_snapshot
from jobmart.jobs.scheduled import Layers, catch_up_lake
from jobmart.plans import streams
from jobmart.schemas import LAKE_SCHEMA
from jobmart.sources import files
from jobmart.sources.commits import ConsumerCheckpoint, CommitLog, Manifest
from jobmart.sources.files import PartitionedTable
from jobmart.sources.lake import Lake
from jobmart.sources.mart import Mart
from jobmart.sources.state import StateTable
from jobmart.sources.tables import stream_table
from jobmart.streaming.collection import StreamingPipeline, start_lake_updates
from jobmart.streaming.layers import LakeUpdater, start_mart_updates
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_api_page,
    api_posting,
    create_arrow_table,
    assert_matches_sql,
    make_lake_row,
    march_date,
    rows,
    stop_in_mid_swap,
    list_stored_files,
    table,
    march_utc,
    write_tables,
)

STREAM_INPUT_TABLES = {
    "stream_raw_to_lake": "raw_snapshots",
    "stream_collect_to_lake": "api_pages",
    "stream_collect_to_mart": "api_pages",
    "stream_lake_to_mart": "lake_postings",
    "stream_page_health": "api_pages",
    "stream_new_postings": "api_pages",
    "stream_job_alerts": "lake_postings",
    "stream_counter_growth": "lake_postings",
    "stream_job_trend": "lake_postings",
}


def append_input_file(table_dir: Path, table_name: str, records: list[dict]) -> None:
    """Atomically add a Parquet file to a table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(table_name, records), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(path)


def inject_failure_after_write(patch: pytest.MonkeyPatch) -> None:
    """Make a batch fail just after its first write to a table."""
    for table_cls, method_name in (
        (PartitionedTable, "_write"),
        (StateTable, "upsert"),
    ):

        def write_then_fail(
            self, *args, original_write=getattr(table_cls, method_name)
        ):
            original_write(self, *args)
            raise RuntimeError("stopped by the test")

        patch.setattr(table_cls, method_name, write_then_fail)


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_late_data_and_mid_batch_failure_do_not_change_result(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    source = STREAM_INPUT_TABLES[name]
    records = random.Random(0).sample(tables[source], len(tables[source]))
    # Send later dates first so that subsequent chunks contain mostly late-arriving data.
    if source == "lake_postings":
        records.sort(key=lambda row: row["snapshot_date"].day < 11)
    input_dir = write_tables(tmp_path / "data", **tables)
    source_path = Path(input_dir, f"{source}.parquet")
    source_path.unlink()
    chunk_size = len(records) // 3

    def run_stream():
        return getattr(streams, name)(spark, input_dir, str(tmp_path / "output"))

    append_input_file(source_path, source, records[:chunk_size])
    run_stream()
    append_input_file(source_path, source, records[chunk_size : 2 * chunk_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        inject_failure_after_write(patch)
        run_stream()
    append_input_file(source_path, source, records[2 * chunk_size :])

    assert assert_matches_sql(run_stream(), name, input_dir) > 0


def test_rewrites_only_date_partitions_with_new_latest_snapshot(spark, tmp_path):
    lake_dir = tmp_path / "lake"
    mart_dir = tmp_path / "mart"

    def ingest(*records):
        append_input_file(lake_dir, "lake_postings", list(records))
        start_mart_updates(
            spark, str(lake_dir), str(mart_dir), str(tmp_path / "checkpoint")
        ).awaitTermination()
        return rows(spark.read.parquet(str(mart_dir)), "id")

    assert ingest(make_lake_row("a", 11, 12), make_lake_row("gone", 12, 10)) == [
        ("a",),
        ("gone",),
    ]
    first_day_files = list_stored_files(mart_dir / "snapshot_date=2025-03-11")
    assert ingest(make_lake_row("late", 11, 10), make_lake_row("b", 12, 14)) == [
        ("a",),
        ("b",),
    ]
    assert list_stored_files(mart_dir / "snapshot_date=2025-03-11") == first_day_files
    assert ingest(make_lake_row("null list", 12, 16, keyword=None)) == [("a",)]


def test_failure_during_snapshot_swap_preserves_other_documents(
    spark, tmp_path, monkeypatch
):
    def make_upload_df(path, minute, run_stamp="2025031101"):
        jobs = {"job": [api_posting(f"{path}{minute}")]}
        record = {
            "path": path,
            "run_stamp": run_stamp,
            "uploaded_at": march_utc(11, 1, minute),
            "jobs": jobs,
        }
        return table(spark, "raw_snapshots", [record])

    updater = LakeUpdater(spark, str(tmp_path / "lake"), str(tmp_path / "state"))
    updater.apply(
        make_upload_df("a", 0)
        .union(make_upload_df("b", 0))
        .union(make_upload_df("c", 0, "never")),
        0,
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_in_mid_swap(patch)
        updater.apply(make_upload_df("a", 1), 1)

    updater.apply(make_upload_df("a", 1), 1)

    assert rows(updater.lake.read(), "id") == [("a1",), ("b0",)]
    assert rows(updater.rejected(), "path", "run_stamp") == [("c", "never")]


def test_empty_rerun_or_empty_later_snapshot_clears_date_partition(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    mart = Mart(spark, str(tmp_path / "mart"))

    def publish(records, *snapshots):
        lake_df = table(spark, "lake_postings", records).withColumnRenamed(
            "file_path", "source"
        )
        lake.publish(
            lake_df.select(*LAKE_SCHEMA.names),
            [Snapshot(march_date(day), hour) for day, hour in snapshots],
        )
        start_mart_updates(
            spark, lake.root, mart.root, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return rows(mart.read(), "id")

    assert publish(
        [make_lake_row("a", 11), make_lake_row("b", 12)], (11, 10), (12, 10)
    ) == [("a",), ("b",)]
    assert publish([], (11, 10)) == [("b",)]
    assert publish([], (12, 14)) == []


def test_lake_stays_in_sync_with_batch_collector_output(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    lake = Lake(spark, str(tmp_path / "lake"))

    def ingest(*pages):
        store_runs(table(spark, "api_pages", list(pages)), raw_dir)
        start_lake_updates(
            spark, raw_dir, lake.root, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return rows(lake.read(), "source", "id")

    assert ingest(
        make_api_page(1, 0, [api_posting("a")]), make_api_page(2, 0, [api_posting("b")])
    ) == [("1", "a"), ("2", "b")]
    assert ingest(make_api_page(1, 0, [])) == [("2", "b")]


def test_running_consumers_process_new_commit_without_rereading_old_commits(
    spark, tmp_path, monkeypatch
):
    layers = Layers.under(str(tmp_path))
    checkpoint_dirs = [str(tmp_path / name) for name in ("to-lake", "to-mart")]
    for commit_number in range(1, 41):
        CommitLog(spark, layers.raw).add(Manifest(commit_number, stage="_staged/none"))
    CommitLog(spark, layers.raw).mark_installed(Manifest(40))
    ConsumerCheckpoint(spark, checkpoint_dirs[0]).move_to(40)
    queries = [
        start_lake_updates(
            spark, layers.raw, layers.lake, checkpoint_dirs[0], every="200 milliseconds"
        ),
        start_mart_updates(
            spark,
            layers.lake,
            layers.mart,
            checkpoint_dirs[1],
            every="200 milliseconds",
        ),
    ]

    def wait_for_full_micro_batch():
        for query in queries:
            target_batch_id = (query.lastProgress or {"batchId": 0})["batchId"] + 2
            deadline = time.time() + 120
            while (
                not query.lastProgress
                or query.lastProgress["batchId"] < target_batch_id
            ):
                assert not query.awaitTermination(1) and time.time() < deadline

    try:
        store_runs(
            table(spark, "api_pages", [make_api_page(1, 0, [api_posting("new")])]),
            layers.raw,
        )
        wait_for_full_micro_batch()
        assert rows(Mart(spark, layers.mart).read(), "id") == [("new",)]
        accessed_paths, resolve = [], files.resolve
        monkeypatch.setattr(
            files,
            "resolve",
            lambda session, path: accessed_paths.append(path) or resolve(session, path),
        )
        wait_for_full_micro_batch()
    finally:
        for query in queries:
            query.stop()
    next_commit_paths = {
        f"{layers.raw}/_commits/0000000042.json",
        f"{layers.lake}/_commits/0000000002.json",
    }
    assert {
        path for path in accessed_paths if "/bookmark-" not in path
    } == next_commit_paths
    assert not [
        query
        for query in queries
        if "_commits" in query.lastProgress.sources[0].description
    ]


def test_rows_from_other_documents_survive_streaming_batch_catch_up_and_run_retraction(
    spark, tmp_path
):
    layers = Layers.under(str(tmp_path))
    pipeline = StreamingPipeline(spark, layers, str(tmp_path / "state"))
    lake = Lake(spark, layers.lake)
    (tmp_path / "other.json").write_text(
        json.dumps({"jobs": {"job": [api_posting("other")]}})
    )
    load_raw_snapshot(spark, str(tmp_path / "other.json"), "2025031901", layers.lake)

    pipeline.apply(
        table(spark, "api_pages", [make_api_page(1, 0, [api_posting("streamed")])]), 0
    )
    catch_up_lake(
        table(spark, "api_pages", [make_api_page(2, 0, [api_posting("batch")])]), layers
    )
    assert rows(lake.read(), "id") == [("batch",), ("other",), ("streamed",)]

    pipeline.apply(table(spark, "api_pages", [make_api_page(1, 1, body="{")]), 1)
    assert (
        rows(lake.read(), "id")
        == rows(pipeline.read_mart(), "id")
        == [("batch",), ("other",)]
    )


def test_failed_run_is_removed_from_all_layers_and_mart_falls_back_to_previous_snapshot(
    spark, tmp_path
):
    pipeline = StreamingPipeline(
        spark, Layers.under(str(tmp_path)), str(tmp_path / "state")
    )
    (tmp_path / "api_pages.parquet").mkdir()
    query = pipeline.start(
        stream_table(spark, str(tmp_path), "api_pages"), every="1 second"
    )

    def ingest(*pages):
        append_input_file(tmp_path / "api_pages.parquet", "api_pages", list(pages))
        query.processAllAvailable()
        return rows(pipeline.read_mart(), "id", "snapshot_hour")

    try:
        # The last run on March 19 is valid but has no postings, so that date partition is initially empty.
        runs = {
            1: ("ten", march_utc(19, 1)),
            2: (None, march_utc(19, 3)),
            3: ("next day", march_utc(20, 1)),
        }
        first_pages = (
            make_api_page(
                run_id, 0, [api_posting(posting_id)] * bool(posting_id), at=ts
            )
            for run_id, (posting_id, ts) in runs.items()
        )
        assert ingest(*first_pages) == [("next day", 10)]
        next_day_files = list_stored_files(tmp_path / "mart/snapshot_date=2025-03-20")
        assert ingest(make_api_page(2, 1, body="{", at=march_utc(19, 3))) == [
            ("next day", 10),
            ("ten", 10),
        ]
        assert ingest(make_api_page(1, 1, body="[]")) == [("next day", 10)]
    finally:
        query.stop()
    assert (
        list_stored_files(tmp_path / "mart/snapshot_date=2025-03-20") == next_day_files
    )
    assert (
        rows(pipeline.to_mart.mart.read(), "id")
        == rows(pipeline.to_mart.lake.read(), "id")
        == [("next day",)]
    )
    assert rows(spark.read.json(str(tmp_path / "raw")), "source") == [("3",)]
    assert rows(pipeline.collector.failed_runs(), "run_id") == [(1,), (2,)]


def test_batch_lists_and_reads_only_affected_data_and_recovers_from_failure_in_each_layer(
    spark, tmp_path, monkeypatch
):
    pipeline = StreamingPipeline(
        spark, Layers.under(str(tmp_path)), str(tmp_path / "state")
    )
    history = [
        make_api_page(1, 0, [api_posting("old")], at=march_utc(18, 1)),
        make_api_page(2, 0, [api_posting("same hour")]),
    ]
    pipeline.apply(table(spark, "api_pages", history), 0)
    # Corrupt all existing page and raw files so that the next batch fails if it reads any of them.
    for path in list_stored_files(tmp_path / "raw") | list_stored_files(
        tmp_path / "state/collector/pages"
    ):
        path.write_text("damaged")
    accessed_paths, resolve = [], files.resolve
    monkeypatch.setattr(
        files,
        "resolve",
        lambda session, path: accessed_paths.append(path) or resolve(session, path),
    )

    pages = table(spark, "api_pages", [make_api_page(3, 0, [api_posting("new")])])
    for target_cls, method_name in (
        (ConsumerCheckpoint, "move_to"),
        (Mart, "replace_days"),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            TypeError, match="not callable"
        ):
            patch.setattr(target_cls, method_name, None)
            pipeline.apply(pages, 1)
    pipeline.apply(pages, 1)

    assert accessed_paths and not [
        path
        for path in accessed_paths
        if "2025-03-18" in path or "snapshot_date=*" in path
    ]
    assert rows(pipeline.read_mart(), "id") == [("new",), ("old",), ("same hour",)]


RECORD_FACTORIES = {
    "lake_postings": lambda n: make_lake_row(
        f"p{n}", 11 + n, read_cnt=n, posting_date=f"2025-03-{11 + n}T09:00:00+0900"
    ),
    "api_pages": lambda n: make_api_page(n, 0, [api_posting(f"p{n}")]),
    "raw_snapshots": lambda n: {
        "path": f"p{n}",
        "run_stamp": "2025031101",
        "uploaded_at": march_utc(11),
        "jobs": {"job": [api_posting(f"p{n}")]},
    },
}


@pytest.mark.parametrize(
    "name",
    [
        "stream_counter_growth",
        "stream_job_alerts",
        "stream_new_postings",
        "stream_raw_to_lake",
    ],
)
def test_batch_with_one_new_row_does_not_rewrite_existing_files(spark, tmp_path, name):
    source = STREAM_INPUT_TABLES[name]
    input_dir = write_tables(
        tmp_path / "data", user_profiles=[{"user_id": 1, "desired_job": "java"}]
    )
    source_path = Path(input_dir, f"{source}.parquet")
    files_after_batch = []
    source_path.unlink()
    for batch_index in range(2):
        append_input_file(source_path, source, [RECORD_FACTORIES[source](batch_index)])
        assert (
            getattr(streams, name)(spark, input_dir, str(tmp_path / "output")).count()
            == batch_index + 1
        )
        files_after_batch.append(list_stored_files(tmp_path / "output"))
    assert files_after_batch[0] < files_after_batch[1]
