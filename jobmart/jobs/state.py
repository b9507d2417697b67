"""Incrementally maintain a state table with one current row per posting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.flatten import build_lake, get_latest_uploads, with_snapshot_keys
from jobmart.operators.history import (
    POSTING_STATE_SCHEMA,
    get_current_postings,
    merge_posting_state,
)
from jobmart.sources.state import StateTable


def upsert_lake_rows(lake_df: DataFrame, state_root: str) -> None:
    """Upsert lake rows into the state table, inserting new postings and updating existing ones.

    The upsert is atomic and idempotent: an interrupted run or a repeated merge leaves the state unchanged.
    """
    state_table = StateTable(
        lake_df.sparkSession, state_root, POSTING_STATE_SCHEMA, "id"
    )
    state_table.upsert(merge_posting_state(state_table.matching(lake_df), lake_df))


def upsert_uploads(uploads_df: DataFrame, state_root: str) -> None:
    """Upsert the postings from newly collected raw documents into the state table."""
    documents_df = with_snapshot_keys(get_latest_uploads(uploads_df)).where(
        F.col("snapshot_date").isNotNull()
    )
    upsert_lake_rows(build_lake(documents_df), state_root)


def read_current_postings(spark: SparkSession, state_root: str) -> DataFrame:
    """Read the latest version of every posting ever recorded in the state table."""
    return get_current_postings(
        StateTable(spark, state_root, POSTING_STATE_SCHEMA, "id").read()
    )
