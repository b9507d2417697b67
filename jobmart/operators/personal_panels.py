"""Build each job seeker's personalized charts and lists from the postings that match their full profile.

Seekers are never joined directly to postings. Postings are pre-aggregated into counts and top-k lists per
job, region and pair of minimum requirements. These few rows are then combined once per audience: the
seekers who share a job and region, meet the same requirements and therefore see the same dashboard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.locations import to_display_name, extract_provinces
from jobmart.functions.text import to_term_set, terms
from jobmart.operators.matching import (
    QUALIFICATION_COLUMNS,
    MARKET_KEY,
    REQUIREMENT_COLUMNS,
    ELIGIBILITY_CONDITION,
    prepare_seekers,
    get_vacancies,
)
from jobmart.operators.panels import build_list_entries, list_sort_order
from jobmart.operators.ranking import top_k
from jobmart.operators.shortlists import DEFAULT_TOP_K
from jobmart.operators.snapshots import max_aggregates
from jobmart.runtime import materialize, get_shuffle_partitions, splittable

_ANY_JOB = ""
_PROFILE_GROUP_KEY = [*MARKET_KEY, *QUALIFICATION_COLUMNS]
_DISPLAY_COLUMNS = (
    "required_education_level_name",
    "experience_level_name",
    "industry_name",
    "keyword",
    "read_cnt",
    "apply_cnt",
)


def _chart_labels() -> Column:
    labels_by_panel = {
        "education": F.array("required_education_level_name"),
        "experience": F.array("experience_level_name"),
        "industry": F.array("industry_name"),
        "keyword": terms("keyword"),
        "job": terms("job_name"),
        "region": F.array_distinct(
            F.transform(
                extract_provinces("location_name"), lambda name: to_display_name(name)
            )
        ),
    }
    return F.map_from_arrays(
        F.lit(list(labels_by_panel)), F.array(*labels_by_panel.values())
    )


def _get_max_requirements_met(
    profile_groups: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the highest requirements among the postings each profile group is eligible for.

    Used as qualification levels, these values match exactly the same postings. Groups with no
    eligible postings are dropped.
    """
    eligible = profile_groups.join(
        offers.select(*MARKET_KEY, *REQUIREMENT_COLUMNS).distinct(), MARKET_KEY
    ).where(ELIGIBILITY_CONDITION)
    return eligible.groupBy(*_PROFILE_GROUP_KEY).agg(
        *max_aggregates(*REQUIREMENT_COLUMNS)
    )


def _join_eligible_audiences(
    rows: DataFrame, audiences: DataFrame, part: list[str]
) -> DataFrame:
    """Join each row to every audience that meets its requirements, partitioned by market and the ``part`` columns.

    Repartitioning before the join fans out keeps each part of a dashboard in a single task. The explicit
    partition count stops Spark from coalescing partitions based on their pre-join size.
    """
    repartitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *MARKET_KEY, *part
    )
    return repartitioned.join(audiences, MARKET_KEY).where(ELIGIBILITY_CONDITION)


def _charts(offers: DataFrame, audiences: DataFrame) -> DataFrame:
    chart_key = ["panel", "label", "week"]
    counts = (
        offers.select(
            *MARKET_KEY,
            *REQUIREMENT_COLUMNS,
            "posted",
            F.explode("charts").alias("panel", "labels")
        )
        .withColumn("label", F.explode("labels"))
        .where("label IS NOT NULL")
        .withColumn(
            "week", F.when(F.col("panel") == "industry", F.trunc("posted", "week"))
        )
        .groupBy(*MARKET_KEY, *REQUIREMENT_COLUMNS, *chart_key)
        .count()
    )
    return (
        _join_eligible_audiences(counts, audiences, chart_key)
        .groupBy(*_PROFILE_GROUP_KEY, *chart_key)
        .agg(F.sum("count").alias("amount"))
    )


def _build_audience_lists(offers: DataFrame, audiences: DataFrame, k: int) -> DataFrame:
    postings = offers.withColumnsRenamed(
        {"posted": "posting_date", "deadline": "expiration_date"}
    )
    entries = build_list_entries(postings, *MARKET_KEY, *REQUIREMENT_COLUMNS)
    candidates = top_k(
        entries, [*MARKET_KEY, *REQUIREMENT_COLUMNS, "panel"], list_sort_order(), k
    )
    top_entries = top_k(
        _join_eligible_audiences(candidates, audiences, ["panel"]),
        [*_PROFILE_GROUP_KEY, "panel"],
        list_sort_order(),
        k,
    )
    return top_entries.select(
        *_PROFILE_GROUP_KEY,
        "panel",
        "label",
        F.lit(None).cast("date").alias("week"),
        "amount"
    )


def personal_panels(
    lake: DataFrame, profiles: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``amount`` per ``user_id``, ``panel``, ``label`` and ``week`` for the latest snapshot.

    For charts, the amount is a posting count, split by posting week for ``industry``. For lists, the label
    is a posting id and the amount is its ranking metric. A null or blank profile field matches everything.
    """
    seekers = (
        prepare_seekers(profiles)
        .fillna({"term": _ANY_JOB})
        .select("user_id", *_PROFILE_GROUP_KEY)
    )
    profile_groups = materialize(seekers.select(*_PROFILE_GROUP_KEY).distinct())
    # Co-locate postings that are aggregated together so each task holds only its share of the counts.
    offers = materialize(
        get_vacancies(lake, None, *_DISPLAY_COLUMNS)
        .hint("rebalance", "region", *REQUIREMENT_COLUMNS)
        .withColumn(
            "term", F.explode(F.array_append(to_term_set("job_name"), _ANY_JOB))
        )
        .join(
            splittable(profile_groups.select(*MARKET_KEY).distinct()),
            MARKET_KEY,
            "left_semi",
        )
        .withColumn("charts", _chart_labels())
        .select(
            *MARKET_KEY,
            *REQUIREMENT_COLUMNS,
            "id",
            "snapshot_date",
            "posted",
            "deadline",
            "read_cnt",
            "apply_cnt",
            "charts"
        )
    )
    requirements_met = materialize(_get_max_requirements_met(profile_groups, offers))
    audience_cols = [
        *MARKET_KEY,
        *(
            F.col(requirement).alias(qualification)
            for requirement, qualification in zip(
                REQUIREMENT_COLUMNS, QUALIFICATION_COLUMNS, strict=True
            )
        ),
    ]
    audiences = requirements_met.select(*audience_cols).distinct()
    panels = _charts(offers, audiences).union(
        _build_audience_lists(offers, audiences, k)
    )
    user_audiences = seekers.join(requirements_met, _PROFILE_GROUP_KEY).select(
        "user_id", *audience_cols
    )
    return user_audiences.join(panels, _PROFILE_GROUP_KEY).select(
        "user_id", "panel", "label", "week", "amount"
    )
