"""Track posting history across the lake's periodic full snapshots.

Rows are first deduplicated to one per posting and snapshot, so a posting's window partition holds
at most one row per snapshot, regardless of duplicates in the input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.times import (
    day_of_snapshot,
    day_of_text,
    hour_of_snapshot,
    parse_time,
    to_snapshot_number,
    snapshot_number,
)
from jobmart.operators.ranking import top_k, with_quantiles
from jobmart.operators.snapshots import (
    latest_aggregates,
    max_aggregates,
    with_adjacent_snapshots,
)
from jobmart.runtime import maybe_repartition
from jobmart.schemas import DATE, LONG, STRING, make_struct

TRACKED_COLUMNS = (
    "title",
    "job_name",
    "location_name",
    "salary_name",
    "expiration_date",
)

_STATE_COLUMNS = ("title", "expiration_date", "read_cnt")
POSTING_STATE_SCHEMA = make_struct(
    id=STRING,
    first_date=DATE,
    snapshot=LONG,
    title=STRING,
    expiration_date=STRING,
    read_cnt=LONG,
)


def _get_observations(lake: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    return lake.groupBy("id", snapshot_number().alias("snapshot")).agg(
        *max_aggregates(*tracked_columns)
    )


def _posting_window() -> Window:
    return Window.partitionBy("id").orderBy("snapshot")


def build_posting_history(
    lake: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history: one row per posting and version of its tracked columns.

    A version is valid until the snapshot that starts the next. Gaps and counter updates do not create versions.
    """
    posting_window = _posting_window()
    tracked_values = F.struct(*tracked_columns)
    versions = (
        _get_observations(lake, tracked_columns)
        .withColumns(
            {
                "position": F.row_number().over(posting_window),
                "sightings": F.count("*").over(Window.partitionBy("id")),
                "unchanged": F.lag(tracked_values)
                .over(posting_window)
                .eqNullSafe(tracked_values),
            }
        )
        .where("NOT unchanged")
        .withColumns(
            {
                "version": F.row_number().over(posting_window),
                "until": F.lead("snapshot").over(posting_window),
                "next_position": F.lead("position").over(posting_window),
            }
        )
    )
    return versions.select(
        "id",
        "version",
        *tracked_columns,
        day_of_snapshot("snapshot").alias("from_date"),
        hour_of_snapshot("snapshot").alias("from_hour"),
        day_of_snapshot("until").alias("to_date"),
        hour_of_snapshot("until").alias("to_hour"),
        F.expr("coalesce(next_position, sightings + 1) - position AS snapshots"),
    )


def snapshot_changes(
    lake: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the postings ``added``, ``returned``, ``edited`` or ``removed`` between consecutive snapshots."""
    posting_window = _posting_window()
    changed_columns_expr = ", ".join(
        f"IF({name} <=> earlier.{name}, NULL, '{name}')" for name in tracked_columns
    )
    diffs = (
        _get_observations(lake, tracked_columns)
        .withColumns(
            {
                "seen_before": F.lag("snapshot").over(posting_window),
                "seen_after": F.lead("snapshot").over(posting_window),
                "earlier": F.lag(F.struct(*tracked_columns)).over(posting_window),
            }
        )
        .withColumn("edits", F.expr(f"concat_ws(',', {changed_columns_expr})"))
    )
    # Each observation emits any change in its own snapshot, plus a removal if it is missing from the next.
    changes = with_adjacent_snapshots(diffs, lake).selectExpr(
        "id",
        """stack(2,
            snapshot,
            CASE WHEN previous IS NULL THEN NULL
                 WHEN seen_before IS NULL THEN 'added'
                 WHEN seen_before < previous THEN 'returned'
                 WHEN edits <> '' THEN 'edited' END,
            next,
            IF(seen_after <=> next, NULL, 'removed')
        ) AS (changed_in, change)""",
        "edits",
    )
    return changes.where(F.col("change").isNotNull()).select(
        day_of_snapshot("changed_in").alias("snapshot_date"),
        hour_of_snapshot("changed_in").alias("snapshot_hour"),
        "id",
        "change",
        F.expr("IF(change = 'edited', edits, NULL) AS changed_columns"),
    )


def posting_lifetimes(lake: DataFrame) -> DataFrame:
    """Return each posting's first and last seen dates, and whether it closed before its deadline."""
    observations = with_adjacent_snapshots(
        maybe_repartition(lake).withColumn("snapshot", snapshot_number()), lake
    )
    # Both sets have at most one element per snapshot.
    postings = observations.groupBy("id").agg(
        F.collect_set("snapshot").alias("seen"),
        F.collect_set("next").alias("followers"),
        F.max(
            F.struct(
                "snapshot", "next", day_of_text("expiration_date").alias("deadline")
            )
        ).alias("last"),
    )
    return postings.select(
        "id",
        day_of_snapshot(F.array_min("seen")).alias("first_date"),
        day_of_snapshot("last.snapshot").alias("last_date"),
        F.expr("bigint(array_size(seen)) AS snapshots"),
        F.expr("bigint(array_size(array_except(seen, followers)) - 1) AS gaps"),
        day_of_snapshot("last.next").alias("gone_date"),
        "last.deadline",
    ).withColumn(
        "outcome",
        F.expr("""CASE WHEN gone_date IS NULL THEN 'listed'
                    WHEN deadline IS NULL THEN 'unknown'
                    WHEN gone_date < deadline THEN 'closed_early'
                    ELSE 'expired' END"""),
    )


def collection_lag(lake: DataFrame) -> DataFrame:
    """Count the postings first seen each day and summarize their ingestion lag in clock hours.

    The lag is the minimum delay before a job seeker can see a posting. Postings without a parsable
    posting time count as ``undated`` and have no lag.
    """
    first_seen = -F.col("earliness")
    histogram = (
        lake.withColumn("earliness", -snapshot_number())
        .groupBy("id")
        .agg(
            *max_aggregates("earliness"),
            *latest_aggregates("posting_date", snapshot="earliness"),
        )
        .groupBy(
            day_of_snapshot(first_seen).alias("snapshot_date"),
            (first_seen - to_snapshot_number(parse_time("posting_date"))).alias(
                "hours"
            ),
        )
        .agg(F.count("*").alias("frequency"))
    )
    return with_quantiles(
        histogram,
        ["snapshot_date"],
        "hours",
        "frequency",
        {"median_hours": 0.5, "p90_hours": 0.9},
        F.expr("sum(frequency) AS postings"),
        F.expr("sum(IF(hours IS NULL, frequency, 0)) AS undated"),
        F.expr("sum(IF(hours > 24, frequency, 0)) AS over_a_day"),
    )


def trending_postings(lake: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` postings by views gained since the previous calendar day."""
    daily_window = Window.partitionBy("id").orderBy("snapshot_date")
    is_consecutive_day = (
        F.datediff("snapshot_date", F.lag("snapshot_date").over(daily_window)) == 1
    )
    view_gains = (
        lake.groupBy("id", "snapshot_date")
        .agg(F.max("title").alias("title"), F.max("read_cnt").alias("views"))
        .withColumn(
            "gain",
            F.when(
                is_consecutive_day, F.col("views") - F.lag("views").over(daily_window)
            ),
        )
        .where("gain > 0")
    )
    return top_k(view_gains, ["snapshot_date"], [F.desc("gain"), "id"], k).select(
        "snapshot_date", "rank", "id", "title", "views", "gain"
    )


def merge_posting_state(state: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Upsert lake rows into a state table with ``POSTING_STATE_SCHEMA``.

    The merge uses only min and max aggregates, so it is idempotent and order-independent. An older
    snapshot never overwrites a newer one.
    """
    updates = lake_rows.where(F.col("id").isNotNull()).select(
        "id",
        F.col("snapshot_date").alias("first_date"),
        snapshot_number().alias("snapshot"),
        *_STATE_COLUMNS,
    )
    return (
        state.unionByName(updates)
        .groupBy("id")
        .agg(
            F.min("first_date").alias("first_date"),
            *max_aggregates("snapshot"),
            *latest_aggregates(*_STATE_COLUMNS),
        )
    )


def get_current_postings(state: DataFrame) -> DataFrame:
    """Return a consumer-facing view of the state table; postings in its latest snapshot are ``active``."""
    latest_snapshot = state.agg(F.max("snapshot")).scalar()
    return state.select(
        "id",
        "first_date",
        day_of_snapshot("snapshot").alias("last_date"),
        hour_of_snapshot("snapshot").alias("last_hour"),
        *_STATE_COLUMNS,
        (F.col("snapshot") == latest_snapshot).alias("active"),
    )
