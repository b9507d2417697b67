"""Helpers for building test tables and comparing results."""

import json
import os
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from jobmart.plans.sql import load_statement
from jobmart.schemas import POSTING_FIELDS, TABLE_SCHEMAS
from jobmart.sources.files import PartitionedTable


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    """Create an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **records: list[dict]) -> str:
    """Write every input table as Parquet; tables without records are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, records.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=repr)


def march_utc(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def march_date(day: int) -> date:
    """Return a date in March 2025."""
    return date(2025, 3, day)


def make_lake_row(posting_id: str, day: int = 11, hour: int = 10, **columns) -> dict:
    """Build a lake row whose defaults pass the mart filters; ``columns`` override the defaults."""
    return {
        "id": posting_id,
        "snapshot_date": march_date(day),
        "snapshot_hour": hour,
        "file_path": f"lake/2025/03/{day:02}/postings_2025_03_{day:02}_{hour:02}h.parquet",
        "job_mid_code": "2",
        "industry_code": "301",
        "keyword": "bonus",
        "job_name": "Java",
        "location_name": "세종",
        **columns,
    }


def api_posting(posting_id, **columns) -> dict:
    """Build a nested API posting that passes the lake filters, setting leaf fields by lake column name."""
    defaults = {"job_mid_code": "2", "industry_code": "301", "keyword": "bonus"}
    fields = {
        "id": posting_id,
        "job_name": "Java",
        "location_name": "세종",
        **defaults,
        **columns,
    }
    posting: dict = {}
    for column, value in fields.items():
        *parents, key = POSTING_FIELDS[column][1].split(".")
        node = posting
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = value
    return posting


def make_api_page(
    run_id: int, page: int, postings=(), *, total=1, status=200, at=None, body=None
) -> dict:
    """Build an API response log record; ``body`` defaults to JSON containing the postings and total."""
    at = at or march_utc(19, 1)
    payload = (
        json.dumps({"jobs": {"total": total, "job": list(postings)}})
        if body is None
        else body
    )
    return {
        "run_id": run_id,
        "page": page,
        "status": status,
        "body": payload,
        "snapshot_ts": at,
        "fetched_at": at,
    }


def list_stored_files(directory: Path) -> set[Path]:
    """List data files recursively, excluding ledger files. Rewritten files get new names."""
    return {path for path in directory.rglob("part-*") if "_ledger" not in path.parts}


def stop_in_mid_swap(patch: pytest.MonkeyPatch) -> None:
    """Make the next partition overwrite fail after deleting the old data and before adding the new data."""
    original_replace = PartitionedTable.replace

    def truncate_then_fail(self, new_rows, partitions):
        original_replace(self, new_rows.limit(0), partitions)
        raise RuntimeError("stopped by the test")

    patch.setattr(PartitionedTable, "replace", truncate_then_fail)


def create_duckdb_connection(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
    return connection


def _to_comparable_sql(column_name: str, data_type: str) -> str:
    if data_type == "DOUBLE":
        return f'round("{column_name}" + 1e-12, 9)'
    if data_type == "DOUBLE[]":
        return f'[round(value + 1e-12, 9) FOR value IN "{column_name}"]'
    return f'"{column_name}"'


def assert_matches_sql(actual_df: DataFrame, query_name: str, input_dir: str) -> int:
    """Assert that columns, types and rows match the query's reference SQL, and return the row count."""
    with create_duckdb_connection(input_dir) as connection:
        connection.execute(f"CREATE TABLE expected AS {load_statement(query_name)}")
        connection.register("actual", actual_df.toArrow())
        expected_columns, actual_columns = (
            [
                column[:2]
                for column in connection.execute(f"DESCRIBE {table_name}").fetchall()
            ]
            for table_name in ("expected", "actual")
        )
        assert actual_columns == expected_columns
        select_list = ", ".join(
            _to_comparable_sql(*column) for column in expected_columns
        )
        differences = {
            f"only {left}": connection.execute(
                f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right} ORDER BY ALL LIMIT 5"
            ).fetchall()
            for left, right in (("expected", "actual"), ("actual", "expected"))
        }
        assert not any(differences.values()), differences
        return connection.execute("SELECT count(*) FROM expected").fetchone()[0]
