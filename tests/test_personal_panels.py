"""Tests for per-seeker dashboards, including audience grouping and pre-shuffle aggregation."""

import re
from itertools import product

from jobmart.operators import personal_panels as panels
from jobmart.plans.seekers import dashboard_by_profile
from tests.support import assert_matches_sql, make_lake_row, rows, table, write_tables


def test_seekers_meeting_same_requirements_share_one_audience(spark, monkeypatch):
    postings = [
        make_lake_row("junior", experience_level_min=1),
        make_lake_row("senior", experience_level_min=10),
    ]
    profiles = [
        {"user_id": years, "desired_job": "java", "years_experience": years}
        for years in range(30)
    ]
    audience_years = []
    original_charts = panels._charts

    def spy_charts(offers_df, audiences_df):
        audience_years.extend(rows(audiences_df, "years"))
        return original_charts(offers_df, audiences_df)

    monkeypatch.setattr(panels, "_charts", spy_charts)
    panels_df = panels.personal_panels(
        table(spark, "lake_postings", postings), table(spark, "user_profiles", profiles)
    )

    assert sorted(audience_years) == [(1,), (10,)]
    counts_by_user = dict(rows(panels_df.where("panel = 'job'"), "user_id", "amount"))
    assert counts_by_user == {years: 1 if years < 10 else 2 for years in range(1, 30)}


def test_audience_fan_out_is_aggregated_before_shuffle(spark, capsys):
    lake_df = table(spark, "lake_postings", [make_lake_row("a")])
    profiles_df = table(spark, "user_profiles", [{"user_id": 1}])
    panels.personal_panels(lake_df, profiles_df).explain()
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", capsys.readouterr().out
    )
    shuffle_keys = [set(re.findall(r"(\w+)#", shuffle)) for shuffle in shuffles]
    assert {"term", "region", "panel"} in shuffle_keys and not [
        key for key in shuffle_keys if {"years", "panel"} <= key
    ]


def test_dashboards_match_sql_with_null_invalid_and_duplicate_levels(spark, tmp_path):
    requirements = [(None, None), (-1, "4"), (3, "1"), (3, "high"), (5, ""), (7, "2")]
    postings = [
        make_lake_row(
            f"p{n}",
            experience_level_min=years,
            required_education_level_code=code,
            read_cnt=n % 7,
        )
        for n, (years, code) in enumerate(requirements * 4)
    ]
    postings += [
        postings[1],
        make_lake_row("p2", experience_level_min=6),
        make_lake_row("unnamed", job_name=None, location_name=None, keyword=None),
        make_lake_row(
            "expert",
            job_name="Go",
            experience_level_min=9,
            required_education_level_code="5",
        ),
    ]
    columns = ("desired_job", "region", "years_experience", "education_level")
    combinations = product(
        [None, " ", "JAVA", "go", "cobol"],
        [None, "세종", "부산"],
        [None, -2, 0, 4, 8],
        [None, 0, 3, 4],
    )
    profiles = [
        {"user_id": user_id, **dict(zip(columns, values, strict=True))}
        for user_id, values in enumerate(combinations)
    ]
    input_dir = write_tables(tmp_path, lake_postings=postings, user_profiles=profiles)
    assert (
        assert_matches_sql(
            dashboard_by_profile(spark, input_dir), "dashboard_by_profile", input_dir
        )
        > 0
    )


def test_duplicate_profile_produces_duplicate_dashboard_rows(spark):
    lake_df = table(spark, "lake_postings", [make_lake_row("a")])
    profile = {"user_id": 1, "years_experience": 2}
    single_rows, duplicated_rows = (
        rows(
            panels.personal_panels(
                lake_df, table(spark, "user_profiles", [profile] * n)
            )
        )
        for n in (1, 2)
    )
    assert single_rows and duplicated_rows == sorted(single_rows * 2, key=repr)
