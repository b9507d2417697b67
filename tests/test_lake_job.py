"""Tests for ingesting raw JSON into the lake."""

import json

import pytest

from jobmart.jobs.lake import load_raw_snapshot, load_uploads
from jobmart.operators.flatten import CategoryFilter
from jobmart.schemas import POSTING_FIELDS
from jobmart.sources.files import read_published
from jobmart.sources.lake import Lake
from tests.support import (
    api_posting,
    march_date,
    rows,
    list_stored_files,
    table,
    march_utc,
)

RUN_STAMP = "2025031101"


def write_document(path, *postings) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        json.dumps({"jobs": {"total": len(postings), "job": postings}}, indent=4),
        "utf-8",
    )
    return str(path)


def read_lake_ids(spark, root) -> list[str]:
    return [posting_id for (posting_id,) in rows(Lake(spark, str(root)).read(), "id")]


def test_flattens_each_leaf_field_into_a_column(spark, tmp_path):
    fields = {name: name for name in POSTING_FIELDS if name != "id"} | {
        "job_mid_code": "2",
        "industry_code": 301,
        "opening_date": 1741649400,
        "location_name": "서울 &gt; R&amp;D",
        "read_cnt": "9",
        "apply_cnt": 100,
        "experience_level_min": 1,
        "experience_level_max": "1,000",
    }
    raw_path = write_document(tmp_path / "raw.json", api_posting(5, **fields))

    partition_dir = load_raw_snapshot(
        spark, raw_path, "2025031116", str(tmp_path / "lake")
    )

    assert partition_dir.endswith("lake/snapshot_date=2025-03-12/snapshot_hour=1")
    assert spark.read.parquet(partition_dir).drop(
        "source", "bucket"
    ).first().asDict() == fields | {
        "id": "5",
        "industry_code": "301",
        "opening_date": "2025-03-10T23:30:00Z",
        "location_name": "서울 > R&amp;D",
        "read_cnt": 9,
        "experience_level_max": None,
    }


@pytest.mark.parametrize(
    ("whole_entries", "kept"), [(False, ["1", "2", "6"]), (True, ["1", "4", "6"])]
)
def test_filters_postings_by_category(spark, tmp_path, whole_entries, kept):
    codes = [
        ("2", "301"),
        ("22", "302"),
        ("5", "301"),
        ("2", "1001,301"),
        (None, "301"),
        ("16,2", "308"),
    ]
    postings = [
        api_posting(str(n), job_mid_code=job, industry_code=industry)
        for n, (job, industry) in enumerate(codes, 1)
    ]
    raw_path = write_document(tmp_path / "raw.json", *postings, None)
    load_raw_snapshot(
        spark,
        raw_path,
        RUN_STAMP,
        str(tmp_path / "lake"),
        category=CategoryFilter(whole_entries=whole_entries),
    )
    assert read_lake_ids(spark, tmp_path / "lake") == kept


def test_rerun_overwrites_only_its_partition_even_with_empty_input(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    lake_dir = tmp_path / "lake"
    load_raw_snapshot(
        spark,
        write_document(tmp_path / "earlier.json", api_posting("e")),
        "2025031100",
        str(lake_dir),
    )
    write_document(raw_dir / "a.json", api_posting("a"), api_posting("a"))
    write_document(raw_dir / "b.json", api_posting("b"))
    load_raw_snapshot(spark, str(raw_dir), RUN_STAMP, str(lake_dir))
    assert read_lake_ids(spark, lake_dir) == ["a", "a", "b", "e"]

    load_raw_snapshot(
        spark,
        write_document(raw_dir / "a.json", api_posting("c")),
        RUN_STAMP,
        str(lake_dir),
    )
    assert read_lake_ids(spark, lake_dir) == ["b", "c", "e"]

    for name in ("a.json", "b.json"):
        load_raw_snapshot(
            spark, write_document(raw_dir / name), RUN_STAMP, str(lake_dir)
        )
    assert read_lake_ids(spark, lake_dir) == ["e"]
    assert Lake(spark, str(lake_dir)).snapshots() == [
        (march_date(11), 9),
        (march_date(11), 10),
    ]
    assert not [
        path
        for path in lake_dir.rglob("*")
        if "staging" in path.name or "temporary" in path.name
    ]


def test_truncated_document_fails_job_and_preserves_existing_rows(spark, tmp_path):
    raw_path = tmp_path / "raw.json"
    lake_dir = tmp_path / "lake"
    load_raw_snapshot(
        spark, write_document(raw_path, api_posting("a")), RUN_STAMP, str(lake_dir)
    )
    raw_path.write_text(raw_path.read_text()[:60])
    with pytest.raises(Exception, match="Unreadable raw document"):
        load_raw_snapshot(spark, str(raw_path), RUN_STAMP, str(lake_dir))
    assert read_lake_ids(spark, lake_dir) == ["a"]


def test_rejects_invalid_run_stamp_before_writing(spark, tmp_path):
    with pytest.raises(ValueError):
        load_raw_snapshot(
            spark,
            write_document(tmp_path / "raw.json"),
            "2025031125",
            str(tmp_path / "lake"),
        )
    assert not list_stored_files(tmp_path)


def test_archive_replay_removes_stale_rows_of_moved_or_invalid_documents(
    spark, tmp_path
):
    def make_upload(path, stamp, minute):
        jobs = {"job": [api_posting(f"{path}{minute}")]}
        return {
            "path": path,
            "run_stamp": stamp,
            "uploaded_at": march_utc(11, 1, minute),
            "jobs": jobs,
        }

    raw_dir, lake_dir, rejected_dir = (
        str(tmp_path / name) for name in ("raw", "lake", "rejected")
    )
    initial_uploads = [make_upload("a", RUN_STAMP, 0), make_upload("b", RUN_STAMP, 0)]
    load_uploads(
        table(spark, "raw_snapshots", initial_uploads), raw_dir, lake_dir, rejected_dir
    )
    rerun_uploads = [make_upload("a", "2025031103", 1), make_upload("b", "never", 1)]
    load_uploads(
        table(spark, "raw_snapshots", initial_uploads + rerun_uploads),
        raw_dir,
        lake_dir,
        rejected_dir,
    )

    assert rows(Lake(spark, lake_dir).read(), "id", "snapshot_hour") == [("a1", 12)]
    assert rows(read_published(spark, rejected_dir), "path", "run_stamp") == [
        ("b", "never")
    ]


def test_restored_archive_is_compacted_into_indented_json_files(spark, tmp_path):
    uploads = [
        {
            "path": str(n),
            "run_stamp": RUN_STAMP,
            "uploaded_at": march_utc(11, 1),
            "jobs": {"job": [api_posting(str(n))]},
        }
        for n in range(100)
    ]
    raw_dir, lake_dir, rejected_dir = (
        tmp_path / name for name in ("raw", "lake", "rejected")
    )
    load_uploads(
        table(spark, "raw_snapshots", uploads),
        str(raw_dir),
        str(lake_dir),
        str(rejected_dir),
    )

    file_contents = [path.read_text("utf-8") for path in list_stored_files(raw_dir)]
    assert len(file_contents) == 4 and all(
        "\n  " in text and "세종" in text for text in file_contents
    )
    assert (
        sum(len(json.loads(text)) for text in file_contents)
        == len(read_lake_ids(spark, lake_dir))
        == 100
    )


def test_read_newest_returns_latest_non_empty_snapshot(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    for stamp, posting_ids in (
        ("2025031101", ["a"]),
        ("2025031201", ["b"]),
        ("2025031203", []),
    ):
        raw_path = write_document(tmp_path / "raw.json", *map(api_posting, posting_ids))
        load_raw_snapshot(spark, raw_path, stamp, lake.root)
    latest_rows = [
        rows(lake.read_newest(day), "id")
        for day in (None, march_date(11), march_date(13))
    ]
    assert latest_rows == [[("b",)], [("a",)], []]
