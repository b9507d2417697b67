"""Forecast each posting's application count on the lake's latest date.

The baseline extrapolates a posting's recent daily application rate. It is corrected by the median
residual from earlier days in the same feature bucket. The median minimises absolute error and is
robust to outliers in the counters.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.operators.snapshots import collect_snapshot_dates

_RATE_WINDOW_DAYS = 6
# A daily change is a spike, most likely a data error, if it deviates by about this multiple of the usual rate.
_SPIKE_THRESHOLD = 6
_MIN_EXAMPLES = 20
_FEATURE_COLUMNS = ["known_days", "pace_class", "jump"]


def _build_features(daily_counts: DataFrame) -> DataFrame:
    """Add point-in-time features and the posting's next observation to each daily count."""
    posting_window = Window.partitionBy("id").orderBy("snapshot_date")
    elapsed_days = F.datediff(
        "snapshot_date", F.lag("snapshot_date").over(posting_window)
    )
    rate = (
        F.col("applications").cast("double")
        - F.lag("applications").over(posting_window)
    ) / elapsed_days
    # Trimmed mean of the recent daily rates, falling back to the minimum if there are fewer than three.
    trimmed_mean_expr = """
        CASE WHEN array_size(rates) = 0 THEN 0
             WHEN array_size(rates) < 3 THEN array_min(rates)
             ELSE (aggregate(rates, 0D, (total, r) -> total + r) - array_min(rates) - array_max(rates))
                  / (array_size(rates) - 2) END"""
    return (
        daily_counts.withColumn("rate", rate)
        .withColumns(
            {
                "rates": F.collect_list("rate").over(
                    posting_window.rowsBetween(1 - _RATE_WINDOW_DAYS, 0)
                ),
                "next_applications": F.lead("applications").over(posting_window),
                "next_date": F.lead("snapshot_date").over(posting_window),
            }
        )
        .withColumn("pace", F.expr(f"greatest({trimmed_mean_expr}, 0)"))
        .withColumn(
            "jump",
            F.expr(
                f"IF(abs(rate - pace) > {_SPIKE_THRESHOLD} * (pace + 2), sign(rate - pace), 0)"
            ),
        )
        .withColumns(
            {
                "known_days": F.expr("least(array_size(rates), 3)"),
                "pace_class": F.expr("IF(jump = 0, floor(log2(pace + 1)), 0)"),
                # Expected error magnitude, used to normalize residuals across low- and high-volume postings.
                "scale": F.expr("""CASE WHEN jump <> 0 THEN abs(rate - pace)
                            WHEN rate IS NULL THEN sqrt(abs(double(applications)) + 1)
                            ELSE pace + 1 END"""),
            }
        )
    )


def application_forecast(lake: DataFrame) -> DataFrame:
    """Return a ``forecast`` for the latest date for each posting with an application count on the previous one.

    Counts from the latest date are only reported as ``actual`` and do not leak into the forecast.
    """
    snapshot_dates = collect_snapshot_dates(lake)
    base_day, target_day = (
        snapshot_dates[-2:] if len(snapshot_dates) > 1 else (None, None)
    )
    base_date, target_date = (F.lit(day).cast("date") for day in (base_day, target_day))
    daily_counts = (
        lake.where(F.col("apply_cnt").isNotNull())
        .groupBy("id", "snapshot_date")
        .agg(F.max("apply_cnt").alias("applications"))
    )
    features = _build_features(daily_counts)
    residual_expr = "(double(next_applications) - applications - pace * datediff(next_date, snapshot_date)) / scale"
    corrections = (
        features.where(F.col("next_date") < target_date)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(
            F.expr(f"percentile_approx({residual_expr}, 0.5) AS correction"),
            F.count("*").alias("examples"),
        )
        .where(F.col("examples") >= _MIN_EXAMPLES)
    )
    # Safe to broadcast: rates are bucketed by powers of two, so there are at most a few hundred rows.
    corrections = F.broadcast(corrections)
    forecast = (
        F.col("applications")
        + F.col("pace") * F.datediff(target_date, base_date)
        + F.col("scale") * F.coalesce("correction", F.lit(0))
    )
    return (
        features.where(F.col("snapshot_date") == base_date)
        .join(corrections, _FEATURE_COLUMNS, "left")
        .select(
            "id",
            F.col("applications").alias("base_applications"),
            F.col("next_applications").alias("actual"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )
