"""Job market reports built from the lake: competition, salaries, employers and demand trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.salary import classify_seniority, yearly_pay
from jobmart.functions.text import blank_to_null, terms
from jobmart.functions.times import day_of_text
from jobmart.operators.ranking import with_quantiles
from jobmart.operators.snapshots import get_all_postings, get_open_postings
from jobmart.runtime import materialize


def explode_job_terms() -> Column:
    """Return an expression that explodes ``job_name`` into one ``term`` per job or skill."""
    return F.explode(terms("job_name")).alias("term")


def get_daily_terms(lake: DataFrame) -> DataFrame:
    """Return ``snapshot_date``, ``id`` and ``term`` for the terms postings listed in any snapshot of a day.

    Snapshots from the same day are nearly identical, so rows are deduplicated before the explode.
    """
    daily_postings = lake.select("snapshot_date", "id", "job_name").distinct()
    return daily_postings.select("snapshot_date", "id", explode_job_terms())


def competition_by_job(lake: DataFrame) -> DataFrame:
    """Compute applications per view and median applications per posting, by job and experience level."""
    group_keys = ["term", "experience_level_code"]
    histogram = (
        get_all_postings(
            lake, "job_name", "experience_level_code", "read_cnt", "apply_cnt"
        )
        .dropna(subset=["read_cnt", "apply_cnt"])
        .select("*", explode_job_terms())
        .groupBy(*group_keys, "apply_cnt")
        .agg(F.count("*").alias("frequency"), F.sum("read_cnt").alias("views"))
    )
    summary = with_quantiles(
        histogram,
        group_keys,
        "apply_cnt",
        "frequency",
        {"median_applications": 0.5},
        F.expr("sum(frequency) AS postings"),
        F.expr("sum(views) AS views"),
        F.expr("sum(frequency * apply_cnt) AS applications"),
    )
    apply_rate = F.try_divide("applications", "views").alias("apply_rate")
    return summary.select(
        *group_keys,
        "postings",
        "views",
        "applications",
        apply_rate,
        "median_applications",
    )


def salary_by_job(lake: DataFrame) -> DataFrame:
    """Compute annual salary disclosure counts and quartiles (in units of 10,000 KRW) by job and seniority."""
    histogram = (
        get_all_postings(lake, "job_name", "salary_name", "experience_level_min")
        .withColumns(
            {
                "band": classify_seniority("experience_level_min"),
                "pay": yearly_pay("salary_name"),
            }
        )
        .select("band", "pay", explode_job_terms())
        .groupBy("term", "band", "pay")
        .agg(F.count("*").alias("frequency"))
    )
    return with_quantiles(
        histogram,
        ["term", "band"],
        "pay",
        "frequency",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
        F.expr("sum(frequency) AS postings"),
        F.expr("sum(IF(pay IS NULL, 0, frequency)) AS disclosed"),
    )


def company_hiring(lake: DataFrame) -> DataFrame:
    """Summarize each company's postings, views, applications, market share and most frequent job."""
    postings = materialize(
        get_all_postings(
            lake, "company_name", "job_name", "read_cnt", "apply_cnt"
        ).withColumn("company_name", blank_to_null("company_name"))
    )
    market_stats = postings.agg(
        F.struct(F.max("snapshot").alias("newest"), F.count("*").alias("size"))
    )
    company_totals = (
        postings.withColumn("market", market_stats.scalar())
        .groupBy(F.col("company_name").alias("company"))
        .agg(
            F.count("*").alias("postings"),
            F.expr("count_if(snapshot = market.newest) AS active"),
            F.expr("coalesce(sum(read_cnt), 0) AS views"),
            F.expr("coalesce(sum(apply_cnt), 0) AS applications"),
            F.expr("count(*) / max(market.size) AS share"),
        )
    )
    top_jobs = (
        postings.select("company_name", explode_job_terms())
        .groupBy("company_name", "term")
        .agg(F.count("*").alias("listed"))
        .groupBy("company_name")
        .agg(F.expr("min(struct(-listed, term)).term AS top_job"))
    )
    return company_totals.join(
        top_jobs, F.expr("company <=> company_name"), "left"
    ).drop("company_name")


def job_demand_trend(lake: DataFrame) -> DataFrame:
    """Compute each job's daily posting count, share, week-over-week change and seven-day moving average.

    Every job gets a row for every date in the lake. Dates without snapshots are treated as missing
    data rather than zero demand, and are excluded from the comparisons.
    """
    daily_totals = lake.groupBy("snapshot_date").agg(
        F.count_distinct("id").alias("day_total")
    )
    calendar = daily_totals.agg(
        F.collect_list(F.struct("snapshot_date", "day_total"))
    ).scalar()
    # The calendar and each term's map have at most one entry per day.
    zero_filled_counts = (
        get_daily_terms(lake)
        .groupBy("term", "snapshot_date")
        .agg(F.count_distinct("id").alias("postings"))
        .groupBy("term")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(snapshot_date, postings))) AS by_day"
            )
        )
        .withColumn("calendar", calendar)
        .select("term", "by_day", F.inline("calendar"))
        .withColumn(
            "postings", F.expr("coalesce(try_element_at(by_day, snapshot_date), 0)")
        )
    )
    daily_window = Window.partitionBy("term").orderBy(F.unix_date("snapshot_date"))
    return zero_filled_counts.select(
        "snapshot_date",
        "term",
        "postings",
        F.expr("postings / day_total AS share"),
        (
            F.col("postings")
            - F.max("postings").over(daily_window.rangeBetween(-7, -7))
        ).alias("week_change"),
        F.avg("postings").over(daily_window.rangeBetween(-6, 0)).alias("week_mean"),
    )


def open_postings_calendar(lake: DataFrame, days_ahead: int = 60) -> DataFrame:
    """Count the current postings that are open, opening and closing, by industry and upcoming date.

    Postings are pre-aggregated by opening and closing date before being exploded over the calendar.
    """
    offsets = {
        name: F.datediff(day_of_text(column), "snapshot_date")
        for name, column in (("opens", "opening_date"), ("closes", "expiration_date"))
    }
    period_counts = (
        get_open_postings(lake, "industry_name", "opening_date", "expiration_date")
        .withColumns(offsets)
        .where("opens <= closes")
        .withColumns(
            {
                name: F.expr(f"least(greatest({name}, -1), {days_ahead + 1})")
                for name in offsets
            }
        )
        .groupBy("industry_name", "snapshot_date", *offsets)
        .agg(F.count("*").alias("postings"))
    )
    return (
        period_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(days_ahead)))
        )
        .groupBy(
            "industry_name", F.expr("date_add(snapshot_date, ahead) AS calendar_date")
        )
        .agg(
            F.expr(
                "sum(IF(ahead BETWEEN opens AND closes, postings, 0)) AS open_postings"
            ),
            F.expr("sum(IF(ahead = opens, postings, 0)) AS opening"),
            F.expr("sum(IF(ahead = closes, postings, 0)) AS closing"),
        )
    )
