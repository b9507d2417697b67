"""Tests for building the mart from the lake and querying both with SQL."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobmart.functions.times import Snapshot
from jobmart.jobs import mart as mart_job
from jobmart.jobs.mart import (
    backfill,
    refresh_day,
    refresh_from_lake,
    refresh_with_incomplete_postings,
)
from jobmart.operators.mart import build_mart
from jobmart.schemas import LAKE_ROW_SCHEMA, MART_SCHEMA
from jobmart.sources.catalog import run_sql
from jobmart.sources.lake import Lake, DirectoryLakeSource
from jobmart.sources.mart import Mart
from tests.support import (
    create_arrow_table,
    make_lake_row,
    march_date,
    rows,
    list_stored_files,
    table,
)


def write_lake_file(root, relative_path: str, *ids: str, written: int = 1) -> None:
    """Write a lake file in the YYYY/MM/DD layout and set its modification time to ``written`` (epoch seconds)."""
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table("lake_postings", [make_lake_row(i) for i in ids]).select(
            LAKE_ROW_SCHEMA.names
        ),
        path,
    )
    os.utime(path, (written, written))


def publish(spark, root, snapshot: Snapshot, *ids: str) -> Lake:
    lake = Lake(spark, str(root))
    records = [make_lake_row(i, snapshot.day.day, snapshot.hour) for i in ids]
    lake.publish(
        table(spark, "lake_postings", records).withColumnRenamed("file_path", "source"),
        [snapshot],
    )
    return lake


def read_mart_rows(spark, root) -> list[tuple]:
    return rows(Mart(spark, str(root)).read(), "snapshot_date", "id")


def test_build_mart_explodes_list_columns_into_cartesian_product(spark):
    lake_df = table(
        spark,
        "lake_postings",
        [
            make_lake_row(
                "product",
                keyword="a,b",
                job_name="Python, Spark,SQL",
                location_name="서울 > 중구,경기",
            ),
            make_lake_row("null list", keyword=None),
            make_lake_row("empty", keyword="", location_name=""),
            make_lake_row("repeats", keyword="a,a,"),
        ],
    )
    mart_df = build_mart(lake_df)
    assert mart_df.columns == MART_SCHEMA.names and len(mart_df.columns) == 19 + 1
    assert rows(mart_df.groupBy("id").count()) == [
        ("empty", 1),
        ("product", 12),
        ("repeats", 3),
    ]
    assert rows(mart_df.where("id = 'empty'"), "keyword", "location_name") == [
        ("", None)
    ]


@pytest.mark.parametrize(
    ("newest_by", "winner"), [("write_time", "rerun"), ("snapshot_hour", "noon")]
)
def test_rerun_of_earlier_hour_is_selected_only_when_ordering_by_write_time(
    spark, tmp_path, newest_by, winner
):
    write_lake_file(tmp_path, "lake/2025/03/11/p_10h.parquet", "rerun", written=9)
    write_lake_file(tmp_path, "lake/2025/03/11/p_12h.parquet", "noon", written=5)
    refresh_day(
        spark, f"{tmp_path}/lake/2025/03/11/", str(tmp_path / "mart"), newest_by
    )
    assert read_mart_rows(spark, tmp_path / "mart") == [(march_date(11), winner)]


def test_refresh_day_overwrites_only_its_partition_even_with_empty_input(
    spark, tmp_path
):
    mart_dir = str(tmp_path / "mart")
    for year in (2024, 2025):
        write_lake_file(tmp_path, f"lake/{year}/03/11/p_10h.parquet", "a")
        refresh_day(spark, f"{tmp_path}/lake/{year}/03/11", mart_dir)
    assert read_mart_rows(spark, mart_dir) == [
        (date(2024, 3, 11), "a"),
        (march_date(11), "a"),
    ]

    write_lake_file(tmp_path, "lake/2025/03/11/p_12h.parquet", written=2)
    refresh_day(spark, f"{tmp_path}/lake/2025/03/11", mart_dir)
    assert read_mart_rows(spark, mart_dir) == [(date(2024, 3, 11), "a")]


def test_empty_latest_snapshot_in_partitioned_lake_clears_mart_partition(
    spark, tmp_path
):
    mart_dir = str(tmp_path / "mart")
    day_dir = f"{tmp_path}/lake/snapshot_date=2025-03-11"
    publish(spark, tmp_path / "lake", Snapshot(march_date(11), 9), "a")
    refresh_day(spark, day_dir, mart_dir, "snapshot_hour")
    assert read_mart_rows(spark, mart_dir) == [(march_date(11), "a")]
    publish(spark, tmp_path / "lake", Snapshot(march_date(11), 10))
    refresh_day(spark, day_dir, mart_dir, "snapshot_hour")
    assert read_mart_rows(spark, mart_dir) == []


def test_reads_lake_file_with_string_typed_counters(spark, tmp_path):
    day_dir = tmp_path / "2025/03/11"
    day_dir.mkdir(parents=True)
    record = {name: ["1"] for name in LAKE_ROW_SCHEMA.names} | {
        "read_cnt": ["100"],
        "apply_cnt": ["n/a"],
        "id": [7],
    }
    pq.write_table(pa.table(record), day_dir / "p.parquet")
    refresh_day(spark, str(day_dir), str(tmp_path / "mart"))
    assert rows(
        Mart(spark, str(tmp_path / "mart")).read(), "id", "read_cnt", "apply_cnt"
    ) == [("7", 100, None)]


def test_days_with_same_schema_share_one_scan(spark, tmp_path, capsys):
    root = tmp_path / "job lake"
    for day in (11, 12, 13):
        write_lake_file(root, f"2025/03/{day}/p.parquet", f"dated{day}")
    for day in (14, 15):
        publish(spark, root, Snapshot(march_date(day), day), f"own{day}")
    (root / "2025/03/16").mkdir()
    pq.write_table(
        pa.table({name: ["16"] for name in LAKE_ROW_SCHEMA.names}),
        root / "2025/03/16/p.parquet",
    )

    lake = DirectoryLakeSource(spark, str(root))
    lake_df = lake.rows(
        {day: source.path for day, source in mart_job.select_day_sources(lake).items()}
    )
    ids = ["dated11", "dated12", "dated13", "own14", "own15", "16"]
    assert rows(lake_df, "snapshot_date", "id") == [
        (march_date(int(posting_id[-2:])), posting_id) for posting_id in ids
    ]
    lake_df.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema") == 2
    assert rows(lake.rows({})) == []


def test_read_daily_returns_latest_non_empty_snapshot_per_day(spark, tmp_path):
    assert rows(Lake(spark, str(tmp_path)).read_daily()) == []
    for day, hour, ids in (
        (11, 10, "a"),
        (11, 12, "b"),
        (12, 10, "c"),
        (12, 12, ""),
        (13, 10, ""),
    ):
        lake = publish(spark, tmp_path, Snapshot(march_date(day), hour), *ids)
    # Add a deliberately corrupt file, which would fail the read if it were opened.
    (tmp_path / "snapshot_date=2025-03-11/snapshot_hour=10/part-9.parquet").write_text(
        "no Parquet"
    )
    assert rows(lake.read_daily(), "id", "snapshot_hour") == [("b", 12), ("c", 10)]


def test_refresh_day_requires_dated_directory_with_parquet_files(spark, tmp_path):
    for day_dir in ("", None, f"{tmp_path}/latest", f"{tmp_path}/2025/02/30"):
        with pytest.raises(ValueError):
            refresh_day(spark, day_dir, str(tmp_path / "mart"))
    write_lake_file(tmp_path, "2025/03/11/p.PARQUET", "a")
    for day_dir in (f"{tmp_path}/2025/03/11", f"{tmp_path}/2025/03/12"):
        with pytest.raises(FileNotFoundError):
            refresh_day(spark, day_dir, str(tmp_path / "mart"))


def test_backfill_clears_empty_days_and_preserves_failed_and_out_of_range_days(
    spark, tmp_path
):
    mart_dir = str(tmp_path / "mart")
    days = [march_date(day) for day in (10, 11, 12, 13)]
    mart_job.overwrite_mart_days(
        table(spark, "lake_postings", [make_lake_row("old", day.day) for day in days]),
        days,
        mart_dir,
    )
    write_lake_file(tmp_path, "lake/2025/03/10/p.parquet", "outside")
    write_lake_file(tmp_path, "lake/2025/03/11/p.parquet", "new", "new")
    write_lake_file(tmp_path, "lake/2025/03/13/p.parquet")

    report_df = backfill(
        spark,
        DirectoryLakeSource(spark, str(tmp_path / "lake")),
        mart_dir,
        march_date(11),
        march_date(13),
    )

    assert rows(report_df.drop("source_path")) == [
        (march_date(11), "built", 2, 2, 1),
        (march_date(12), "failed", None, None, None),
        (march_date(13), "empty", 0, 0, 0),
    ]
    assert read_mart_rows(spark, mart_dir) == [
        (march_date(10), "old"),
        (march_date(11), "new"),
        (march_date(11), "new"),
        (march_date(12), "old"),
    ]


def test_resumed_backfill_builds_only_pending_or_changed_days(spark, tmp_path):
    lake = DirectoryLakeSource(spark, str(tmp_path / "lake"))
    mart_dir = tmp_path / "mart"
    for day in (11, 12, 13):
        write_lake_file(tmp_path, f"lake/2025/03/{day}/p.parquet", "a")
    backfill(spark, lake, str(mart_dir), march_date(11), march_date(12))
    original_files = list_stored_files(mart_dir / "snapshot_date=2025-03-11")
    write_lake_file(tmp_path, "lake/2025/03/12/p.parquet", "rewritten", written=2)

    backfill(spark, lake, str(mart_dir), march_date(11))

    assert read_mart_rows(spark, mart_dir) == [
        (march_date(11), "a"),
        (march_date(12), "rewritten"),
        (march_date(13), "a"),
    ]
    assert list_stored_files(mart_dir / "snapshot_date=2025-03-11") == original_files


def test_refresh_with_incomplete_postings_overwrites_only_affected_partitions(
    spark, tmp_path
):
    for records in (
        [make_lake_row("a", 11), make_lake_row("b", 12)],
        [make_lake_row("c", 12, job_name=None)],
    ):
        refresh_with_incomplete_postings(
            table(spark, "lake_postings", records), str(tmp_path)
        )
    mart_df = spark.read.parquet(str(tmp_path))
    assert set(mart_df.columns) == {*MART_SCHEMA.names, "incomplete"}
    assert rows(mart_df, "id", "job_name", "incomplete") == [
        ("a", "Java", False),
        ("c", None, True),
    ]


def test_run_sql_discovers_partitions_added_after_previous_query(spark, tmp_path):
    roots = str(tmp_path / "lake"), str(tmp_path / "mart")
    sql = "SELECT snapshot_date, snapshot_hour, id FROM lake JOIN mart USING (snapshot_date, id)"
    expected = []
    assert rows(run_sql(spark, sql, *roots)) == expected
    for snapshot in (Snapshot(march_date(11), 10), Snapshot(march_date(12), 14)):
        refresh_from_lake(publish(spark, roots[0], snapshot, "a"), [snapshot], roots[1])
        expected.append((*snapshot, "a"))
        assert rows(run_sql(spark, sql, *roots)) == expected
