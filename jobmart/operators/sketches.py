"""Approximate distinct counts and percentiles from bounded-size sketches, where exact results are expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from jobmart.functions.times import period_start
from jobmart.operators.market import get_daily_terms, explode_job_terms
from jobmart.schemas import DATE, STRING, make_struct

JOB_SKETCH_SCHEMA = make_struct(term=STRING, sketch=BinaryType(), snapshot_date=DATE)

# 2**14 registers: at most 16 KiB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def build_daily_job_sketches(lake: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the posting ids for each day and job."""
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _HLL_LG_CONFIG_K)
    return (
        get_daily_terms(lake)
        .groupBy("term", "snapshot_date")
        .agg(sketch.alias("sketch"))
    )


def estimate_postings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postings per job by day, by week and overall, using only the daily sketches."""
    period_start_by_grain = F.create_map(
        *(
            col
            for grain in ("day", "week")
            for col in (F.lit(grain), period_start("snapshot_date", grain))
        ),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select(
            "term",
            "sketch",
            F.explode(period_start_by_grain).alias("grain", "period_start"),
        )
        .groupBy("grain", "period_start", "term")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("postings"))
    )


def view_percentiles(lake: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of posting view counts for each day and job."""
    view_counts = (
        lake.where(F.col("read_cnt").isNotNull())
        .groupBy("snapshot_date", "id", "job_name")
        .agg(F.max("read_cnt").alias("views"))
        .select("snapshot_date", "id", "views", explode_job_terms())
        .groupBy("snapshot_date", "term", "id")
        .agg(F.max("views").alias("views"))
    )
    percentiles = F.percentile_approx("views", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return (
        view_counts.groupBy("snapshot_date", "term")
        .agg(F.count("*").alias("postings"), percentiles.alias("p"))
        .selectExpr(
            "snapshot_date",
            "term",
            "postings",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )
