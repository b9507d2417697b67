"""Tests for state tables and shared storage."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobmart import runtime
from jobmart.jobs.state import upsert_lake_rows, read_current_postings
from jobmart.schemas import LONG, make_struct
from jobmart.sources.files import read_published, replace_table
from jobmart.sources.state import StateTable
from tests.support import make_lake_row, march_date, rows, list_stored_files, table


def create_failing_df(spark):
    return spark.range(1).select(
        F.raise_error("stopped by the test").cast("long").alias("id")
    )


def test_upserts_are_merged_and_compacted_and_failed_write_leaves_state_unchanged(
    spark, tmp_path
):
    state = StateTable(
        spark, str(tmp_path), make_struct(id=LONG, value=LONG), "id", compact_every=3
    )
    expected = {}
    for step in range(8):
        state.upsert(
            spark.range(step, step + 2).withColumn("value", F.lit(step).cast("long"))
        )
        expected |= {step: step, step + 1: step}
        if step in (2, 6):
            with pytest.raises(Exception, match="stopped by the test"):
                state.upsert(create_failing_df(spark).withColumn("value", F.col("id")))
        assert dict(rows(state.read())) == expected and state.read().count() == len(
            expected
        )
    assert len(list(tmp_path.iterdir())) == 6


def corrupt_parquet_data(path) -> None:
    """Zero out a Parquet file's data pages, leaving only its footer readable."""
    data = path.read_bytes()
    footer_size = int.from_bytes(data[-8:-4], "little") + 8
    path.write_bytes(
        data[:4] + bytes(len(data) - 4 - footer_size) + data[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink()


def test_lookup_of_old_and_recent_keys_skips_files_between_key_ranges(spark, tmp_path):
    state = StateTable(
        spark, str(tmp_path), make_struct(id=LONG, value=LONG), "id", compact_every=2
    )
    with runtime.session_defaults(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        for offset in range(3):
            state.upsert(
                spark.range(offset, 10_000, 3).selectExpr(
                    "id * 7 % 10000 AS id", "0L AS value"
                )
            )
    state.upsert(spark.sql("SELECT 4321L AS id, 1L AS value"))
    lookup_keys = {*range(20), 4_321, *range(9_500, 10_000)}
    skippable_files = [
        path
        for path in list_stored_files(tmp_path)
        if lookup_keys.isdisjoint(pq.read_table(path)["id"].to_pylist())
    ]
    for path in skippable_files:
        corrupt_parquet_data(path)

    def look_up(keys):
        return dict(
            rows(
                state.matching(
                    runtime.create_local_df(
                        spark, [(key,) for key in keys], make_struct(id=LONG)
                    )
                )
            )
        )

    assert look_up([*lookup_keys, 3, None, -1, 10_001]) == {
        key: int(key == 4_321) for key in lookup_keys
    }
    assert look_up([3]) == {3: 0} and look_up([None]) == {}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        state.read().collect()


def test_failed_refresh_preserves_published_table(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped by the test"):
        replace_table(create_failing_df(spark), str(tmp_path))
    assert rows(read_published(spark, str(tmp_path))) == [(0,), (1,)]


def test_single_row_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    upsert_lake_rows(
        table(spark, "lake_postings", [make_lake_row("a"), make_lake_row("b")]),
        str(tmp_path),
    )
    files_before = list_stored_files(tmp_path)
    upsert_lake_rows(
        table(spark, "lake_postings", [make_lake_row("a", 12)]), str(tmp_path)
    )
    assert files_before < list_stored_files(tmp_path)
    assert (
        spark.read.parquet(
            *map(str, list_stored_files(tmp_path) - files_before)
        ).count()
        == 1
    )


def test_older_snapshot_does_not_overwrite_newer_snapshot(spark, tmp_path):
    newer = [
        make_lake_row("a", 12, 14, title=None, read_cnt=3),
        make_lake_row("a", 12, 14, read_cnt=5),
    ]
    older = [make_lake_row("a", 11, title="old", read_cnt=9), make_lake_row("gone", 11)]
    for records in (newer, older, newer, older):
        upsert_lake_rows(table(spark, "lake_postings", records), str(tmp_path))
    assert rows(read_current_postings(spark, str(tmp_path))) == [
        ("a", march_date(11), march_date(12), 14, None, None, 5, True),
        ("gone", march_date(11), march_date(11), 10, None, None, None, False),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = runtime.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5)) == 5
    with pytest.raises(ValueError):
        runtime.collect_bounded(spark.range(6), 5)


def test_replace_table_overwrites_existing_table_but_not_unrelated_files(
    spark, tmp_path
):
    path = tmp_path / "table"
    replace_table(spark.range(2), str(path))
    assert rows(replace_table(spark.range(1), str(path))) == [(0,)]

    notes_path = path / "notes.txt"
    notes_path.write_text("keep")
    for invalid_path in (tmp_path, path, notes_path):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(3), str(invalid_path))
    assert notes_path.read_text() == "keep"
