"""Tests for the reuse and isolation of persisted indexes, embeddings and skill mentions."""

import pytest
from pyspark.sql import functions as F

from jobmart.functions.times import Snapshot
from jobmart.operators.recommend import search_by_skill_text
from jobmart.operators.search import dense
from jobmart.plans import recommendations
from jobmart.plans.sql import load_statement
from jobmart.sources.vectors import PostingIndexStore
from tests.support import (
    data_dir,
    create_duckdb_connection,
    make_lake_row,
    march_date,
    rows,
    list_stored_files,
    table,
    march_utc,
    write_tables,
)

POSTINGS = [
    make_lake_row("one", 11, job_name="a", title="One"),
    make_lake_row("two", 11, job_name="a,b", title="Two"),
]


class TermCountEncoder:
    """Fake encoder that derives embeddings from the term count and records the term sets it receives."""

    def __init__(self):
        self.given = []

    def __call__(self, term_sets):
        self.given += [",".join(terms) for (terms,) in rows(term_sets)]
        return term_sets.withColumn(
            "embedding", F.array(F.lit(2.0), F.array_size("terms").cast("double"))
        )


def test_search_encodes_only_query_text_and_index_is_scoped_to_encoder_and_snapshot(
    spark, tmp_path
):
    lake = table(spark, "lake_postings", POSTINGS)
    root = str(tmp_path)
    PostingIndexStore(spark, root, TermCountEncoder(), "length").store(lake)
    files_before = list_stored_files(tmp_path)
    index_store = PostingIndexStore(spark, root, TermCountEncoder(), "length")

    index_store.store(lake)
    results = search_by_skill_text(
        index_store.open(),
        ["X, y", "y,x ,x", "X, y", " ", None],
        index_store.encoder,
        k=1,
    )

    assert rows(results, "typed_text", "title", "score") == [
        ("X, y", "Two", 1.0),
        ("y,x ,x", "Two", 1.0),
    ]
    assert (
        index_store.encoder.given == ["x,y"]
        and list_stored_files(tmp_path) == files_before
    )
    with pytest.raises(LookupError):
        index_store.open(Snapshot(march_date(12), 10))
    with pytest.raises(LookupError):
        PostingIndexStore(spark, root, TermCountEncoder()).open()


def test_new_or_rerun_snapshot_gets_own_index_without_refitting_centroids(
    spark, tmp_path, monkeypatch
):
    index_store = PostingIndexStore(spark, str(tmp_path), TermCountEncoder())
    index_store.store(table(spark, "lake_postings", POSTINGS))
    monkeypatch.setattr(dense, "fit_centroids", None)
    for posting in (make_lake_row("newer", 12), make_lake_row("rerun", 11)):
        index_store.store(table(spark, "lake_postings", [posting]))
    indexed_ids = [
        rows(index_store.open(snapshot).items, "id")
        for snapshot in index_store.snapshots()
    ]
    assert indexed_ids == [[("rerun",)], [("newer",)]]


def test_approximate_search_reuses_exact_search_index_and_reaches_target_recall(
    spark, tmp_path, monkeypatch
):
    input_dir = data_dir("sf0.01")
    store_dir = str(tmp_path)
    with create_duckdb_connection(input_dir) as connection:
        expected = connection.execute(
            f"SELECT user_id, id FROM ({load_statement('recommend_by_embedding')})"
        ).fetchall()
    exact = rows(
        recommendations.recommend_by_embedding(
            spark, input_dir, vector_store=store_dir
        ),
        "user_id",
        "id",
    )
    files_before = list_stored_files(tmp_path)

    monkeypatch.setattr(dense, "fit_centroids", None)
    approximate = rows(
        recommendations.recommend_approx(spark, input_dir, 0.92, store_dir),
        "user_id",
        "id",
    )

    assert (
        sorted(exact) == sorted(expected)
        and list_stored_files(tmp_path) == files_before
    )
    assert (
        len(approximate) == len(expected)
        and 0.9 <= len(set(approximate) & set(expected)) / len(expected) < 1
    )


def test_refresh_accepts_function_as_encoder_and_encodes_each_term_set_once(
    spark, tmp_path
):
    lake = [
        *POSTINGS,
        make_lake_row("two", 12, job_name="B, a"),
        make_lake_row("three", 12, job_name="a,b,c"),
    ]
    input_dir = write_tables(
        tmp_path, lake_postings=lake, user_profiles=[{"user_id": 1, "skills": "x,y,z"}]
    )
    encoder = TermCountEncoder()
    changes = recommendations.recommend_refresh(
        spark, input_dir, encoder=lambda term_sets: encoder(term_sets)
    )
    assert rows(changes, "id", "change", "rank") == [
        ("one", "gone", None),
        ("three", "entered", 1),
        ("two", "kept", 2),
    ]
    assert sorted(encoder.given) == ["a", "a,b", "a,b,c", "x,y,z"]


def test_recommendations_reuse_extracted_skills_without_reading_source_text(
    spark, tmp_path
):
    tables = {
        "lake_postings": POSTINGS,
        "user_profiles": [{"user_id": 1}],
        "term_vectors": [
            {"term": "a", "embedding": [1.0, 0.0]},
            {"term": "b", "embedding": [0.0, 1.0]},
        ],
    }
    resume = {"resume_id": 5, "user_id": 1, "submitted_at": march_utc(11)}
    with_text_dir = write_tables(
        tmp_path / "earlier", **tables, resumes=[resume | {"resume_text": "B"}]
    )
    mentions_dir = str(tmp_path / "mentions")
    recommendations.extract_skills(spark, with_text_dir, mentions_dir)
    without_text_dir = write_tables(tmp_path / "now", **tables, resumes=[resume])
    results = recommendations.recommend_by_extracted_skills(
        spark, without_text_dir, k=1, mentions_dir=mentions_dir
    )
    assert rows(results) == [(1, 1, "two", 0.707107, ["b"])]
