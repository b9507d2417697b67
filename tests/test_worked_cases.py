"""Small test cases with hand-computed expected results. All data is synthetic."""

import json

import pytest

from jobmart.jobs import collect
from jobmart.jobs.dashboard import build_panels_for_input
from jobmart.jobs.lake import load_raw_snapshot
from jobmart.operators.encoders import MeanOfTerms
from jobmart.operators.mentions import find_mentions
from jobmart.plans import recommendations
from jobmart.sources.files import read_published
from jobmart.sources.lake import Lake
from jobmart.sources.star import StarMart
from jobmart.sources.vectors import CachedEncoder
from tests.support import (
    make_api_page,
    api_posting,
    assert_matches_sql,
    data_dir,
    make_lake_row,
    march_date,
    rows,
    stop_in_mid_swap,
    list_stored_files,
    table,
    march_utc,
    write_tables,
)


@pytest.fixture(scope="module")
def disguised(tmp_path_factory):
    """Write API pages containing string values that look like JSON objects."""
    elements = [
        '{"id": "cut',
        "{}",
        json.dumps(api_posting("fake")),
        api_posting("real", title='{"a'),
    ]
    pages = [
        make_api_page(1, 0, elements, total=4),
        make_api_page(
            2,
            0,
            body=json.dumps(
                {"jobs": json.dumps({"total": 1, "job": [api_posting("fake")]})}
            ),
        ),
        make_api_page(3, 0, body='{"jobs":"\\u007B\\"total\\":1}"}'),
    ]
    return write_tables(tmp_path_factory.mktemp("disguised"), api_pages=pages)


def test_stores_all_pages_of_run_spanning_two_hours(spark, tmp_path):
    pages = [
        make_api_page(1, 0, [api_posting("a")], at=march_utc(19, 1)),
        make_api_page(1, 1, [api_posting("b")], at=march_utc(19, 2)),
    ]
    snapshot_dir = collect.collect_snapshot(
        table(spark, "api_pages", pages), march_utc(19, 1), str(tmp_path)
    )
    assert rows(spark.read.json(snapshot_dir), "page") == [(0,), (1,)]


def test_failure_during_swap_preserves_other_runs_and_documents(
    spark, tmp_path, monkeypatch
):
    raw_dir = str(tmp_path / "raw")
    lake_dir = str(tmp_path / "lake")

    def collect_runs(*run_ids):
        pages = table(
            spark,
            "api_pages",
            [
                make_api_page(run_id, 0, [api_posting(f"p{run_id}")])
                for run_id in run_ids
            ],
        )
        return collect.collect_snapshot(pages, march_utc(19, 1), raw_dir)

    def load_document(name):
        (tmp_path / name).write_text(json.dumps({"jobs": {"job": [api_posting(name)]}}))
        load_raw_snapshot(spark, str(tmp_path / name), "2025031901", lake_dir)

    collect_runs(1, 2), load_document("a"), load_document("b")
    for step in (lambda: collect_runs(1), lambda: load_document("a")):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped by the test"
        ):
            stop_in_mid_swap(patch)
            step()
    load_document("a")
    assert rows(spark.read.json(collect_runs(1)), "source") == [("1",), ("2",)]
    assert rows(Lake(spark, lake_dir).read(), "id") == [("a",), ("b",)]


@pytest.fixture(scope="module")
def two_days(tmp_path_factory):
    """Write two daily snapshots in which posting a gains views, b is removed and c is added.

    User 1 is looking for Java jobs in Seoul. User 2 has no job or region preference.
    """
    a_fields = {
        "job_name": "Java,SQL",
        "location_name": "서울 > 다솜구",
        "company_name": "A",
        "experience_level_min": 2,
    }
    a_fields["salary_name"] = "3,000~4,000만원"
    lake = [
        make_lake_row(
            "a", 11, read_cnt=10, posting_date="2025-03-11T07:00:00+0900", **a_fields
        ),
        make_lake_row(
            "b",
            11,
            read_cnt=4,
            job_name="Go",
            company_name="A",
            posting_date="2025-03-11T09:00:00+0900",
        ),
        make_lake_row(
            "a",
            12,
            read_cnt=25,
            apply_cnt=5,
            posting_date="2025-03-11T07:00:00+0900",
            **a_fields,
        ),
        make_lake_row(
            "c", 12, read_cnt=1, job_name="Java, Go", company_name="C", keyword=None
        ),
    ]
    profiles = [
        {
            "user_id": 1,
            "desired_job": " JAVA",
            "skills": "sql",
            "region": "서울",
            "years_experience": 3,
        },
        {"user_id": 2, "skills": "Go", "years_experience": 1},
    ]
    return write_tables(
        tmp_path_factory.mktemp("two-days"),
        lake_postings=lake,
        user_profiles=profiles,
        term_vectors=[
            {"term": term, "embedding": [x, y]}
            for term, x, y in (("sql", 1, 0), ("go", 0, 1))
        ],
        posting_details=[
            {
                "id": "a",
                "fetched_at": march_utc(11),
                "description": "Java를, JavaScript, java; Go+ go",
            }
        ],
        resumes=[
            {
                "resume_id": 5,
                "user_id": 1,
                "submitted_at": march_utc(11),
                "resume_text": "SQL or NoSQL",
            }
        ],
    )


@pytest.fixture(scope="module")
def one_noon(tmp_path_factory):
    """Write five Java/SQL postings (two for the same vacancy) and one Java posting with two conflicting rows."""
    common_fields = {
        "job_name": "Java,SQL",
        "job_code": "1,2",
        "keyword": "bonus,bonus,",
        "title": "Developer",
    }
    lake = [
        make_lake_row(
            posting_id,
            11,
            12,
            company_name=company,
            apply_cnt=apply_count,
            required_education_level_name="BA",
            **common_fields,
        )
        for posting_id, company, apply_count in zip(
            "abcde", "XXYZW", (9, 100, None, 9, 0), strict=True
        )
    ]
    dates = {
        "opening_date": "2025-03-11T15:00:00Z",
        "expiration_date": "2025-03-13T23:59:59+0900",
    }
    lake += [
        make_lake_row(
            "f",
            11,
            12,
            experience_level_name="new",
            posting_date="2025-03-10T16:00:00Z",
            **dates,
        ),
        make_lake_row(
            "f", 11, 12, keyword="bonus, meals", job_name="Java", job_code="2"
        ),
    ]
    codes = [("2", "301"), ("22", "301"), ("22", "301"), ("2", "1001,301")]
    elements = [
        api_posting("p", job_mid_code=job, industry_code=industry)
        for job, industry in codes
    ]
    return write_tables(
        tmp_path_factory.mktemp("one-noon"),
        lake_postings=lake,
        lake_files=[
            {
                "path": "lake/2025/03/11/postings_2025_03_11_14h.parquet",
                "modified_at": march_utc(11),
            }
        ],
        raw_snapshots=[
            {"path": "search", "uploaded_at": march_utc(11), "jobs": {"job": elements}}
        ],
    )


def test_user_input_filters_every_panel(spark, two_days):
    lake = spark.read.parquet(f"{two_days}/lake_postings.parquet")
    assert rows(
        build_panels_for_input(lake, job="Java", region="서울"),
        "panel",
        "label",
        "amount",
    ) == [
        ("job", "java", 1),
        ("job", "sql", 1),
        ("keyword", "bonus", 1),
        ("most_applied", "a", 5),
        ("most_viewed", "a", 25),
        ("newest", "a", 1),
        ("region", "서울시", 1),
    ]


def test_evaluates_all_four_recommenders_and_publishes_best(spark, tmp_path):
    results = recommendations.select_recommender(
        spark, data_dir("sf0.001"), str(tmp_path)
    )
    evaluation = rows(read_published(spark, f"{tmp_path}/choice"))
    ((best_ranker, hits, _),) = (row for row in evaluation if row[2])
    assert [row[0] for row in evaluation] == [
        "embedding",
        "keyword",
        "tfidf",
        "word2vec",
    ]
    assert (
        hits
        == max(row[1] for row in evaluation)
        == results.where(f"hit AND ranker = '{best_ranker}'").count()
        > 0
    )


def test_accuracy_report_covers_word2vec_and_deterministic_recommenders(spark):
    report = recommendations.recommender_accuracy(spark, data_dir("sf0.001"))
    assert assert_matches_sql(
        report.where("ranker <> 'word2vec'"),
        "_fixed_recommender_accuracy",
        data_dir("sf0.001"),
    )
    assert report.where("ranker = 'word2vec' AND term IS NULL").first().served > 0


def test_embeddings_are_computed_once_and_cached_per_encoder(spark, tmp_path):
    def encode(weight: float):
        encoder = MeanOfTerms(
            table(spark, "term_vectors", [{"term": "a", "embedding": [weight]}])
        )
        return rows(
            CachedEncoder(encoder, str(tmp_path))(
                spark.sql("SELECT array('a') AS terms")
            ),
            "embedding",
        )

    assert encode(1.0) == [([1.0],)]
    files_before = list_stored_files(tmp_path)
    assert encode(1.0) == [([1.0],)] and list_stored_files(tmp_path) == files_before
    assert encode(2.0) == [([2.0],)]


def test_finds_overlapping_mentions_when_tasks_receive_only_term_prefixes(spark):
    documents = spark.sql(
        "SELECT 's' AS source, 'd' AS doc_id, 'React Native, C++ 가가가 reach' AS text"
    )
    dictionary = spark.sql(
        "SELECT explode(array('react', 'react native', 'c', '가가')) AS term"
    )
    mentions = find_mentions(documents, dictionary, max_patterns=3)
    assert rows(mentions, "term", "mentions") == [
        ("react native", 1),
        ("react", 1),
        ("가가", 2),
    ]


def test_star_mart_rerun_overwrites_only_its_date_and_preserves_dimension_keys(
    spark, tmp_path
):
    mart = StarMart(spark, str(tmp_path))
    mart.load(
        table(
            spark,
            "lake_postings",
            [make_lake_row("a", 11), make_lake_row("b", 12, job_name="Go")],
        )
    )
    keys_before = set(rows(mart.values["jobs"].read().selectExpr("hex(key)", "value")))
    mart.load(
        table(
            spark,
            "lake_postings",
            [make_lake_row("c", 12, job_name="Java ,C,,C", keyword=None)],
        )
    )
    assert rows(mart.postings(), "snapshot_date", "id", "keywords", "jobs") == [
        (march_date(11), "a", ["bonus"], ["Java"]),
        (march_date(12), "c", [], ["C", "Java"]),
    ]
    assert keys_before < set(
        rows(mart.values["jobs"].read().selectExpr("hex(key)", "value"))
    )
