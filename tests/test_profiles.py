"""Tests for repairing free-text fields in job seeker profiles. All profiles are synthetic."""

import shutil
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from jobmart.functions.locations import PROVINCES
from jobmart.plans.recommendations import recommend_for_repaired_profiles
from jobmart.plans.seekers import repair_profiles
from jobmart.plans.sql import load_statement
from jobmart.sources.files import read_published
from jobmart.sources.tables import read_profiles
from tests.support import (
    data_dir,
    create_duckdb_connection,
    make_lake_row,
    rows,
    write_tables,
)

RANKERS = {
    "embedding": "recommend_by_embedding",
    "keyword": "recommend_keyword",
    "tfidf": "recommend_tfidf",
}


def normalize_text(text: str | None) -> str:
    return unicodedata.normalize("NFKC", text or "").lower()


def reference_repairs(input_dir: str) -> list[tuple]:
    job_names = (
        pq.read_table(f"{input_dir}/lake_postings.parquet")["job_name"]
        .unique()
        .to_pylist()
    )
    vocabulary = {
        entry.strip()
        for names in job_names
        for entry in normalize_text(names).split(",")
    } - {""}
    short_names = {
        display_name: short_name for short_name, display_name in PROVINCES.items()
    }
    expected = []
    for profile in pq.read_table(f"{input_dir}/user_profiles.parquet").to_pylist():
        known, unknown = set(), set()
        for words in map(str.split, normalize_text(profile["skills"]).split(",")):
            while words:
                match_length = next(
                    (
                        n
                        for n in range(len(words), 0, -1)
                        if " ".join(words[:n]) in vocabulary
                    ),
                    0,
                )
                (known if match_length else unknown).add(
                    " ".join(words[: match_length or 1])
                )
                words = words[match_length or 1 :]
        job = normalize_text(profile["desired_job"]).strip() or None
        region = (profile["region"] or "").strip() or None
        skills = sorted(known), sorted(unknown)
        expected.append(
            (
                profile["user_id"],
                job,
                job in vocabulary,
                *skills,
                short_names.get(region, region),
            )
        )
    return sorted(expected, key=repr)


@pytest.mark.parametrize("tables", ["sf0.1", "empty"])
def test_repair_profiles_matches_reference_implementation(spark, tmp_path, tables):
    input_dir = write_tables(tmp_path) if tables == "empty" else data_dir(tables)
    assert rows(repair_profiles(spark, input_dir)) == reference_repairs(input_dir)


def test_repair_uses_longest_match_and_output_is_readable_as_profiles(spark, tmp_path):
    postings = [
        make_lake_row("a", job_name="React,React Native,Native App,Ｊａｖａ,백엔드"),
        make_lake_row("b", job_name="a  b,app"),
    ]
    raw_skills = "React　Native App java，native, React, a  b"
    profiles = [
        {
            "user_id": 1,
            "desired_job": " ＪＡＶＡ",
            "skills": raw_skills,
            "region": " 경기도",
            "years_experience": -1,
        },
        {
            "user_id": 2,
            "desired_job": "Pilot",
            "skills": unicodedata.normalize("NFD", "백엔드"),
            "region": "화성",
        },
        {
            "user_id": 3,
            "desired_job": " ",
            "skills": " , ",
            "region": "",
            "education_level": 4,
        },
    ]
    input_dir = write_tables(
        tmp_path / "data", lake_postings=postings, user_profiles=profiles
    )
    output_dir = str(tmp_path / "out")

    assert rows(repair_profiles(spark, input_dir, output_dir)) == [
        (
            1,
            "java",
            True,
            ["app", "java", "react", "react native"],
            ["a", "b", "native"],
            "경기",
        ),
        (2, "pilot", False, ["백엔드"], [], "화성"),
        (3, None, False, [], [], None),
    ]
    assert rows(read_profiles(spark, output_dir)) == [
        (1, "java", "app,java,react,react native", "경기", -1, None),
        (2, "pilot", "백엔드", "화성", None, None),
        (3, None, None, None, None, 4),
    ]
    assert rows(
        read_published(spark, f"{output_dir}/unknown"),
        "typed_desired_job",
        "unknown_job",
        "unknown_words",
    ) == [
        (" ＪＡＶＡ", None, ["a", "b", "native"]),
        ("Pilot", "pilot", []),
    ]


def reference_term_sets(input_dir: str) -> dict[tuple, set[str]]:
    recommended_ids = defaultdict(set)
    with create_duckdb_connection(input_dir) as connection:
        for ranker, query in RANKERS.items():
            for user_id, posting_id in connection.execute(
                f"SELECT user_id, id FROM ({load_statement(query)})"
            ).fetchall():
                recommended_ids[user_id, ranker].add(posting_id)
    return recommended_ids


def test_repair_produces_expected_recommendation_outcomes(spark, tmp_path):
    """No posting lists Rust, so the repair drops that skill and its embedding-only recommendations are lost."""
    raw_skills = {1: "Java", 2: "Ｊａｖａ", 3: "SQL, Ｊａｖａ", 4: "Rust"}
    input_dir = write_tables(
        tmp_path,
        lake_postings=[
            make_lake_row("a", job_name="Java"),
            make_lake_row("b", job_name="SQL"),
        ],
        user_profiles=[
            {"user_id": user_id, "desired_job": "ＪＡＶＡ", "skills": text}
            for user_id, text in raw_skills.items()
        ],
        term_vectors=[{"term": term, "embedding": [1.0]} for term in ("java", "rust")],
    )
    term_outcomes = [
        (1, 1, 1, 1, 1, 1, "same"),
        (2, 0, 1, 0, 0, 1, "gained"),
        (3, 1, 2, 1, 0, 1, "changed"),
        (4, 0, 0, 0, 0, 0, "unserved"),
    ]
    embedding_outcomes = [
        *term_outcomes[:2],
        (3, 0, 1, 0, 0, 1, "gained"),
        (4, 1, 0, 0, 1, 0, "lost"),
    ]
    expected = {
        "embedding": embedding_outcomes,
        "keyword": term_outcomes,
        "tfidf": term_outcomes,
    }
    assert rows(recommend_for_repaired_profiles(spark, input_dir)) == sorted(
        (user_id, ranker, *metrics)
        for ranker, outcomes in expected.items()
        for user_id, *metrics in outcomes
    )


def test_empty_profiles_produce_no_recommendation_outcomes(spark, tmp_path):
    assert rows(recommend_for_repaired_profiles(spark, write_tables(tmp_path))) == []
