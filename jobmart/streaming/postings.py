"""Incremental aggregations over lake rows that tolerate out-of-order and arbitrarily late data.

Their state grows with the lake, so it is kept in Parquet tables rather than in Spark's state
store. Each batch is reduced with map-side combining and then merged by union, minimum or maximum,
so processing is idempotent, and only changed rows are written.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from jobmart.functions.times import day_of_text, snapshot_number
from jobmart.operators.market import get_daily_terms, explode_job_terms
from jobmart.operators.matching import prepare_seekers
from jobmart.operators.snapshots import collect_snapshot_dates
from jobmart.schemas import DATE, DAY_KEY_SCHEMA, LONG, STRING, make_struct
from jobmart.sources.files import PartitionedTable
from jobmart.sources.state import StateTable
from jobmart.streaming.runner import cached, start

_ALERT_SCHEMA = make_struct(term=STRING, id=STRING, kind=STRING, snapshot_date=DATE)
_DIGEST_SCHEMA = make_struct(
    user_id=LONG, snapshot_date=DATE, new_postings=LONG, closing_postings=LONG
)
_VIEW_STATS_SCHEMA = make_struct(
    id=STRING,
    readings=LONG,
    first_views=LONG,
    last_views=LONG,
    gained=LONG,
    falls=LONG,
    history=ArrayType(make_struct(snapshot=LONG, views=LONG)),
)
_POSTING_JOBS_SCHEMA = make_struct(id=STRING, job_name=STRING, snapshot_date=DATE)
_WINDOW_COUNT_SCHEMA = make_struct(window_start=DATE, term=STRING, postings=LONG)


class JobAlerts:
    """Build a daily digest of new and closing postings for each job seeker's desired job.

    A posting triggers each kind of alert once, on the first day it qualifies. Alerts are tracked
    per job, not per seeker, and are aggregated to daily counts before being joined to seekers.
    """

    NEW_DAYS, CLOSING_DAYS = 1, 3

    def __init__(self, spark: SparkSession, root: str, profiles: DataFrame):
        self.root, self.profiles = root, profiles
        self.alerts = StateTable(
            spark, f"{root}/alerts", _ALERT_SCHEMA, "term", "id", "kind"
        )
        self.digests = PartitionedTable(
            spark, f"{root}/digests", _DIGEST_SCHEMA, DAY_KEY_SCHEMA.names
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        postings_df = stream_df.select(
            "id", "snapshot_date", "job_name", "posting_date", "expiration_date"
        )
        return start(postings_df, f"{self.root}/checkpoint", self.apply, every)

    def read(self) -> DataFrame:
        """Return the current daily digests."""
        return self.digests.read()

    def apply(self, batch_df: DataFrame, _: int) -> None:
        """Upsert the alerts from one micro-batch and rebuild the affected digest partitions."""
        with cached(batch_df.distinct()) as rows:
            batch_dates = collect_snapshot_dates(rows)
            if not batch_dates:
                return
            due_df = (
                self._due(rows)
                .groupBy(*self.alerts.key)
                .agg(F.min("snapshot_date").alias("snapshot_date"))
            )
            sent_df = self.alerts.read().withColumnRenamed("snapshot_date", "sent_on")
            delta_df = due_df.join(sent_df, self.alerts.key, "left").where(
                "sent_on IS NULL OR snapshot_date < sent_on"
            )
            self.alerts.upsert(delta_df)

        # A late row can backdate an alert from any later date, but never affects dates before its own.
        published_dates = [
            date.fromisoformat(day) for (day,) in self.digests.partitions()
        ]
        affected_dates = {
            day for day in (*batch_dates, *published_dates) if day >= batch_dates[0]
        }
        digests_df = (
            self.alerts.read()
            .where(F.col("snapshot_date") >= batch_dates[0])
            .groupBy("term", "snapshot_date")
            .agg(
                *(
                    F.expr(f"count_if(kind = '{kind}') AS {kind}_postings")
                    for kind in ("new", "closing")
                )
            )
            .join(prepare_seekers(self.profiles), "term")
        )
        self.digests.replace(digests_df, [(day,) for day in affected_dates])

    def _due(self, rows: DataFrame) -> DataFrame:
        date_diffs_df = rows.withColumns(
            {
                "age": F.datediff("snapshot_date", day_of_text("posting_date")),
                "days_left": F.datediff(
                    day_of_text("expiration_date"), "snapshot_date"
                ),
            }
        )
        alert_kinds = F.array(
            F.when(F.col("age").between(0, self.NEW_DAYS), "new"),
            F.when(F.col("days_left").between(0, self.CLOSING_DAYS), "closing"),
        )
        due_df = date_diffs_df.withColumn("kind", F.explode(alert_kinds)).dropna(
            subset="kind"
        )
        return due_df.select(explode_job_terms(), "id", "kind", "snapshot_date")


class ViewGrowthTracker:
    """Track the views each posting gains between snapshots, allowing for counters that decrease.

    A late reading can fall between two existing ones, so each posting stores one reading per snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.tallies = StateTable(spark, f"{root}/tallies", _VIEW_STATS_SCHEMA, "id")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        readings_df = stream_df.where(F.col("read_cnt").isNotNull()).select(
            "id", snapshot_number().alias("snapshot"), F.col("read_cnt").alias("views")
        )
        return start(readings_df, f"{self.root}/checkpoint", self.apply, every)

    def read(self) -> DataFrame:
        """Return the current view statistics for each posting."""
        return self.tallies.read().drop("history")

    def apply(self, batch_df: DataFrame, _: int) -> None:
        """Merge one micro-batch of ``id``, ``snapshot`` and ``views`` into the view statistics."""
        new_readings_df = (
            batch_df.groupBy("id", "snapshot")
            .agg(F.max("views").alias("views"))
            .groupBy("id")
            .agg(F.collect_list(F.struct("snapshot", "views")).alias("arrived"))
        )
        merged_df = (
            self.tallies.read()
            .join(new_readings_df, "id", "right")
            .selectExpr(
                "id",
                "sort_array(flatten(array_compact(array(history, arrived)))) AS both",
            )
            .selectExpr(
                "id",
                "filter(both, (r, i) -> NOT r.snapshot <=> get(both, i + 1).snapshot) AS history",
            )
            .withColumn(
                "steps",
                F.expr(
                    "transform(history, (r, i) -> r.views - history[greatest(i - 1, 0)].views)"
                ),
            )
        )
        self.tallies.upsert(
            merged_df.selectExpr(
                "id",
                "bigint(array_size(history)) AS readings",
                "history[0].views AS first_views",
                "element_at(history, -1).views AS last_views",
                "aggregate(steps, 0L, (total, step) -> total + greatest(step, 0)) AS gained",
                "bigint(array_size(filter(steps, step -> step < 0))) AS falls",
                "history",
            )
        )


class JobTrend:
    """Count distinct postings per job and skill in multi-day sliding windows with a one-day slide.

    Only the windows affected by a batch are recomputed, reading just the date partitions they cover.
    """

    def __init__(self, spark: SparkSession, root: str, window_days: int = 3):
        self.root, self.window_days = root, window_days
        self.job_lists = PartitionedTable(
            spark, f"{root}/job-lists", _POSTING_JOBS_SCHEMA, DAY_KEY_SCHEMA.names
        )
        self.windows = PartitionedTable(
            spark, f"{root}/windows", _WINDOW_COUNT_SCHEMA, ["window_start"]
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over lake rows."""
        return start(
            stream_df.select(*_POSTING_JOBS_SCHEMA.names),
            f"{self.root}/checkpoint",
            self.apply,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current posting counts per window and term."""
        return self.windows.read()

    def apply(self, batch_df: DataFrame, _: int) -> None:
        """Append one micro-batch and recompute the affected windows."""
        with cached(batch_df.distinct()) as rows:
            batch_dates = collect_snapshot_dates(rows)
            self.job_lists.append(rows)

        offsets = [timedelta(days) for days in range(self.window_days)]
        window_starts = {day - offset for day in batch_dates for offset in offsets}
        input_partitions = {
            (window_start + offset,)
            for window_start in window_starts
            for offset in offsets
        }
        window_starts_col = F.sequence(
            F.date_sub("snapshot_date", self.window_days - 1), "snapshot_date"
        )
        counts_df = (
            get_daily_terms(self.job_lists.read(input_partitions))
            .withColumn("window_start", F.explode(window_starts_col))
            .where(F.col("window_start").isin(list(window_starts)))
            .groupBy("window_start", "term")
            .agg(F.count_distinct("id").alias("postings"))
        )
        self.windows.replace(
            counts_df, [(window_start,) for window_start in window_starts]
        )
