"""Tests for dashboard filters, panel publishing and building panels from a stored mart."""

import pytest

from jobmart.jobs.dashboard import read_job_panels, publish_dashboard
from jobmart.operators import charts, shortlists
from jobmart.operators.mart import build_mart, build_daily_listing, mart_to_listing
from jobmart.operators.shortlists import DashboardFilter
from jobmart.operators.snapshots import get_daily_rows
from jobmart.sources.files import read_published
from jobmart.sources.tables import read_lake
from tests.support import data_dir, make_lake_row, march_date, rows, table


@pytest.mark.parametrize(
    ("wanted", "ids"),
    [
        (DashboardFilter(), "abc"),
        (DashboardFilter(jobs=["Spark", "Go"]), "ab"),
        (DashboardFilter(regions=["서울"]), "ac"),
        (DashboardFilter(regions=["경기도"]), "b"),
        (DashboardFilter(education=["학사"]), "ab"),
        (DashboardFilter(jobs=["Spark"], education=["학사"], experience=["신입"]), "b"),
    ],
)
def test_every_filter_field_is_optional(spark, wanted, ids):
    degree = {"required_education_level_name": "학사"}
    lake_rows = [
        make_lake_row(
            "a", job_name="Java, Spark", location_name="서울 &gt; 중구", **degree
        ),
        make_lake_row(
            "b",
            job_name="Spark",
            location_name="경기 > 서울",
            experience_level_name="신입",
            **degree
        ),
        make_lake_row("c", job_name="spark", location_name="서울시"),
    ]
    filtered_df = shortlists.filter_postings(
        build_daily_listing(table(spark, "lake_postings", lake_rows)), wanted
    )
    assert rows(filtered_df, "id") == [(posting_id,) for posting_id in ids]


def test_ranked_posting_aggregates_text_across_its_rows_for_the_job(spark):
    lake_rows = [
        make_lake_row("a", job_name="Java", title="first", read_cnt=9),
        make_lake_row("a", job_name="Go", title="second", read_cnt=1),
        make_lake_row("a", 12, job_name="Java", title="third", read_cnt=2),
        make_lake_row(None, job_name="Go", title="no id", read_cnt=5),
    ]
    listing_df = build_daily_listing(table(spark, "lake_postings", lake_rows))
    cols = ("rank", "id", "title", "read_cnt")
    assert rows(shortlists.most_viewed(listing_df), *cols) == [
        (1, "a", "second", 9),
        (1, "a", "third", 2),
        (2, None, "no id", 5),
    ]
    assert rows(shortlists.top_viewed_by_job(listing_df, k=1), "job_name", *cols) == [
        ("Go", 1, None, "no id", 5),
        ("Java", 1, "a", "first", 9),
        ("Java", 1, "a", "third", 2),
    ]


def test_refresh_overwrites_all_panels_unless_day_is_missing(spark, tmp_path):
    lake_df = table(
        spark,
        "lake_postings",
        [make_lake_row("a", 11, read_cnt=5), make_lake_row("b", 12, job_name="Go")],
    )
    publish_dashboard(lake_df, str(tmp_path), march_date(11))
    assert ("most_viewed", "a", 5) in rows(
        read_job_panels(spark, str(tmp_path), "Java"), "panel", "label", "amount"
    )

    publish_dashboard(lake_df, str(tmp_path))
    with pytest.raises(LookupError):
        publish_dashboard(lake_df, str(tmp_path), march_date(13))

    assert rows(read_published(spark, str(tmp_path)), "job", "panel") == [
        ("Go", "keyword"),
        ("Go", "region"),
    ]


@pytest.mark.parametrize(
    "panel",
    [
        charts.postings_by_region,
        charts.benefits_by_job,
        charts.industry_trend,
        shortlists.closing_soon,
        lambda df: shortlists.filter_postings(
            df, DashboardFilter(jobs=["Spark"], regions=["서울"])
        ),
    ],
)
def test_mart_and_lake_produce_identical_panels(spark, panel):
    lake_df = read_lake(spark, data_dir("sf0.001"))
    expected_rows = rows(panel(build_daily_listing(lake_df)))
    assert (
        expected_rows
        and rows(panel(mart_to_listing(build_mart(get_daily_rows(lake_df)))))
        == expected_rows
    )


def test_pivot_benefits_creates_one_column_per_benefit(spark):
    lake_df = table(
        spark,
        "lake_postings",
        [
            make_lake_row("a", keyword="bonus,lunch"),
            make_lake_row("b", keyword="bonus"),
        ],
    )
    pivoted_df = charts.pivot_benefits(
        charts.benefits_by_job(build_daily_listing(lake_df)), ["bonus", "lunch", "gym"]
    )
    assert rows(pivoted_df) == [(march_date(11), "Java", 1.0, 0.5, 0.0)]
