"""Tests for the collect job, standalone and as the first step of a scheduled run."""

import json
from pathlib import Path

import pytest

from jobmart.jobs import scheduled
from jobmart.jobs.collect import CollectionFailed, collect_snapshot, quarantine_pages
from jobmart.jobs.scheduled import Layers, run_all
from jobmart.sources.files import read_published
from jobmart.sources.lake import Lake
from jobmart.sources.mart import Mart
from tests.support import (
    make_api_page,
    api_posting,
    march_date,
    rows,
    list_stored_files,
    table,
    march_utc,
)


def create_api_pages_df(spark, *pages):
    return table(spark, "api_pages", list(pages))


def read_stored_text(path: str) -> str:
    return "".join(file.read_text("utf-8") for file in list_stored_files(Path(path)))


def read_stored_ids(path: str) -> list[str]:
    documents = map(json.loads, read_stored_text(path).splitlines())
    return sorted(
        posting["id"] for document in documents for posting in document["jobs"]["job"]
    )


def test_stores_complete_unescaped_run_in_seoul_hour_partition(spark, tmp_path):
    posting = {"id": 1, "title": "개발자 😀", "unknown": {"kept": [1.5, None]}}
    pages_df = create_api_pages_df(
        spark,
        make_api_page(7, 0, [posting], total="1", at=march_utc(19, 16)),
        make_api_page(8, 0, at=march_utc(19, 17)),
    )

    partition_path = collect_snapshot(pages_df, march_utc(19, 16), str(tmp_path))

    assert partition_path == f"{tmp_path}/snapshot_date=2025-03-20/snapshot_hour=1"
    assert "개발자 😀" in read_stored_text(partition_path)
    assert json.loads(read_stored_text(partition_path))["jobs"] == {
        "total": 1,
        "job": [posting],
    }


def test_rerun_overwrites_only_matching_run(spark, tmp_path):
    root = str(tmp_path)
    other_partition_path = collect_snapshot(
        create_api_pages_df(
            spark, make_api_page(3, 0, [{"id": "c"}], at=march_utc(19, 3))
        ),
        march_utc(19, 3),
        root,
    )
    other_partition_files = list_stored_files(Path(other_partition_path))
    initial_pages = [
        make_api_page(1, 0, [{"id": "a"}]),
        make_api_page(1, 1, [{"id": "a"}]),
        make_api_page(2, 0, [{"id": "b"}]),
    ]
    partition_path = collect_snapshot(
        create_api_pages_df(spark, *initial_pages), march_utc(19, 1), root
    )
    assert read_stored_ids(partition_path) == ["a", "a", "b"]

    collect_snapshot(
        create_api_pages_df(
            spark, make_api_page(1, 0, [{"id": "z"}]), make_api_page(2, 0, status=500)
        ),
        march_utc(19, 1),
        root,
    )

    assert read_stored_ids(partition_path) == ["b", "z"]
    assert list_stored_files(Path(other_partition_path)) == other_partition_files


def test_collection_raises_and_logs_when_no_run_succeeds(spark, tmp_path, caplog):
    with pytest.raises(CollectionFailed):
        collect_snapshot(
            create_api_pages_df(spark, make_api_page(1, 0, body='{"jobs": {}}')),
            march_utc(19, 1),
            str(tmp_path),
        )
    assert "0 runs stored, 1 failed" in caplog.text
    assert not list_stored_files(tmp_path)


def test_bad_responses_are_quarantined_with_body_and_reason(spark, tmp_path):
    throttled_page = make_api_page(1, 1, status=429, body="slow down")
    pages_df = create_api_pages_df(
        spark,
        make_api_page(1, 0),
        throttled_page,
        throttled_page,
        make_api_page(1, 2, body="{}"),
        make_api_page(2, 0, body="{"),
    )
    quarantine_pages(pages_df, str(tmp_path))
    assert rows(
        read_published(spark, str(tmp_path)),
        "run_id",
        "page",
        "body",
        "verdict",
        "reason",
    ) == [
        (1, 1, "slow down", "skipped", "bad_status"),
        (2, 0, "{", "fatal", "bad_json"),
    ]


def test_mart_uses_latest_snapshot_when_runs_finish_out_of_order(spark, tmp_path):
    layers = Layers.under(str(tmp_path))
    pages_df = create_api_pages_df(
        spark,
        make_api_page(1, 0, [api_posting("early")], at=march_utc(19, 1)),
        make_api_page(
            2,
            0,
            [api_posting("late", location_name="서울 &gt; 중구")],
            at=march_utc(19, 3),
        ),
    )
    run_all(pages_df, march_utc(19, 3), layers)
    assert (
        run_all(pages_df, march_utc(19, 1), layers)
        == f"{layers.mart}/snapshot_date=2025-03-19"
    )

    assert rows(Lake(spark, layers.lake).read(), "id", "snapshot_hour") == [
        ("early", 10),
        ("late", 12),
    ]
    assert rows(
        Mart(spark, layers.mart).read(), "id", "location_name", "snapshot_date"
    ) == [("late", "서울시 중구", march_date(19))]


@pytest.mark.parametrize("step", ["load_raw_snapshot", "refresh_day"])
def test_rerun_recovers_from_failure_between_steps(spark, tmp_path, monkeypatch, step):
    layers = Layers.under(str(tmp_path))
    pages_df = create_api_pages_df(
        spark, make_api_page(1, 0, [api_posting("a", keyword="x,y")])
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(scheduled, step, None)
        run_all(pages_df, march_utc(19, 1), layers)

    run_all(pages_df, march_utc(19, 1), layers)

    assert read_stored_ids(layers.raw) == ["a"]
    assert rows(Lake(spark, layers.lake).read(), "id") == [("a",)]
    assert rows(Mart(spark, layers.mart).read(), "id", "keyword") == [
        ("a", "x"),
        ("a", "y"),
    ]
