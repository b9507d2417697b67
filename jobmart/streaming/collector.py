"""Streaming monitors for the collector's API response log.

Both streams project the fields they need before deduplicating, so response bodies never enter state. Spark's
state store holds the running aggregates, and each micro-batch's updates are upserted into a stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmart.functions import payloads
from jobmart.operators.flatten import IT_POSTINGS
from jobmart.operators.pages import PAGE_KEY, parse_pages
from jobmart.operators.snapshots import latest_aggregates
from jobmart.runtime import materialize
from jobmart.schemas import LONG, STRING, TIMESTAMP, make_struct
from jobmart.sources.state import StateTable
from jobmart.streaming.runner import start

_PAGE_HEALTH_SCHEMA = make_struct(
    window_start=TIMESTAMP, requests=LONG, errors=LONG, bad_bodies=LONG, postings=LONG
)
_NEW_POSTINGS_SCHEMA = make_struct(
    id=STRING, first_fetched_at=TIMESTAMP, title=STRING, company_name=STRING, pages=LONG
)


class PageHealthMonitor:
    """Counts requests, errors, malformed response bodies and postings in one-minute tumbling windows."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.table = StateTable(
            spark, f"{root}/minutes", _PAGE_HEALTH_SCHEMA, "window_start"
        )

    def start(self, pages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over ``api_pages`` rows."""
        metrics_df = (
            parse_pages(pages)
            .select(
                *PAGE_KEY,
                "fetched_at",
                "answered",
                "readable",
                payloads.count_postings("jobs").alias("postings"),
            )
            .dropDuplicates(PAGE_KEY)
            .groupBy(F.window("fetched_at", "1 minute"))
            .agg(
                F.count("*").alias("requests"),
                F.expr("count_if(NOT answered) AS errors"),
                F.expr("count_if(answered AND NOT readable) AS bad_bodies"),
                F.sum("postings").alias("postings"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )
        return start(
            metrics_df,
            f"{self.root}/checkpoint",
            lambda batch_df, _: self.table.upsert(batch_df),
            every,
            "update",
        )

    def read(self) -> DataFrame:
        """Read the per-minute metrics computed so far."""
        return self.table.read()


class NewPostingDetector:
    """Detects IT postings fetched by the collector that have never appeared in the lake."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.table = StateTable(spark, f"{root}/postings", _NEW_POSTINGS_SCHEMA, "id")

    def start(
        self, pages: DataFrame, lake: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that anti-joins the postings in ``api_pages`` rows against a static lake."""
        output_fields = ("id", "title", "company_name")
        parsed_postings = F.transform(
            payloads.extract_posting_texts("jobs"),
            lambda text: payloads.parse_posting(
                text, *output_fields, "job_mid_code", "industry_code"
            ),
        )
        it_postings = F.transform(
            F.filter(
                parsed_postings, lambda posting: IT_POSTINGS.keeps_posting(posting)
            ),
            lambda posting: F.struct(
                *(
                    payloads.get_source_field(posting, name).alias(name)
                    for name in output_fields
                )
            ),
        )
        fetched_df = (
            parse_pages(pages)
            .select(*PAGE_KEY, "fetched_at", it_postings.alias("postings"))
            .dropDuplicates(PAGE_KEY)
            .select("*", F.posexplode_outer("postings").alias("position", "posting"))
            .selectExpr(
                "posting.*",
                "fetched_at",
                "-unix_micros(fetched_at) AS earliness",
                "position + 1 = array_position(postings.id, posting.id) AS first_on_page",
            )
            .where(F.col("id").isNotNull())
        )
        # Read the lake only once, and drop known IDs before aggregating so they use no aggregation state.
        known_ids_df = materialize(lake.select("id").distinct())
        new_postings_df = (
            fetched_df.join(known_ids_df, "id", "left_anti")
            .groupBy("id")
            .agg(
                F.min("fetched_at").alias("first_fetched_at"),
                *latest_aggregates("title", "company_name", snapshot="earliness"),
                F.count_if("first_on_page").alias("pages"),
            )
        )
        return start(
            new_postings_df,
            f"{self.root}/checkpoint",
            lambda batch_df, _: self.table.upsert(batch_df),
            every,
            "update",
        )

    def read(self) -> DataFrame:
        """Read the new postings detected so far, one row per posting."""
        return self.table.read()
