"""Validate approximate and ML queries against brute-force results, error bounds or held-out accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.jobs.dashboard import publish_job_sketches
from jobmart.jobs.recommendations import publish_term_vectors
from jobmart.operators import forecast, roles, sketches
from jobmart.operators.word_vectors import Training
from jobmart.plans import market, predictions, recommendations
from jobmart.plans.registry import get_all_queries
from jobmart.sources.files import read_published
from jobmart.sources.tables import read_lake
from tests import quality
from tests.awkward import generate_edge_case_tables
from tests.support import data_dir, make_lake_row, march_date, rows, table, write_tables

DATA_DIR = data_dir("sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["given", "awkward"])
def folder(request, awkward):
    return DATA_DIR if request.param == "given" else awkward


def result(df):
    return df.toArrow().to_pandas()


def assert_ranked_lists(
    ranked_pdf, group_col: str, item_col: str, score_col: str, length: int
) -> None:
    for _, group in ranked_pdf.sort_values("rank").groupby(group_col):
        assert list(group["rank"]) == list(range(1, length + 1))
        sort_keys = list(zip(-group[score_col], group[item_col], strict=True))
        assert sort_keys == sorted(sort_keys) and group[item_col].is_unique


@pytest.mark.parametrize(
    "name",
    [
        "skill_centrality",
        "approx_postings_by_job",
        "approx_view_percentiles",
        "recommend_approx",
        "recommend_word2vec",
        "learn_term_vectors",
        "posting_segments",
        "application_forecast",
        "infer_main_role",
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert get_all_queries()[name](spark, write_tables(tmp_path)).isEmpty()


def test_skill_centrality_matches_exact_page_rank(spark, folder):
    cooccurrences = quality.count_cooccurrences(quality.load_term_lists(folder))
    centrality_pdf = result(market.skill_centrality(spark, folder)).set_index("term")
    assert centrality_pdf["score"].to_dict() == pytest.approx(
        quality.exact_page_rank(cooccurrences), rel=1e-3
    )
    assert centrality_pdf["neighbours"].to_dict() == Counter(
        term for term, _ in cooccurrences
    )


def test_sketch_estimates_are_within_tolerance_of_exact_counts(spark, folder):
    sql = """
        SELECT found.postings AS estimate, truth.postings
        FROM (SELECT grain, IF(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'day'), snapshot_date)) AS period,
                     term, count(DISTINCT id) AS postings
              FROM lake JOIN terms ON text = job_name, unnest(['day', 'week', 'all']) AS grains(grain)
              GROUP BY ALL) truth
        FULL JOIN found ON found.grain = truth.grain AND found.term = truth.term
                       AND period_start IS NOT DISTINCT FROM period"""
    counts = quality.select(
        folder, sql, found=result(market.approx_postings_by_job(spark, folder))
    )
    assert counts.notna().all().all()
    assert (
        (counts["estimate"] - counts["postings"]).abs()
        <= np.maximum(0.05 * counts["postings"], 1)
    ).all()


def test_sketches_have_bounded_size_and_merge_across_runs(spark, tmp_path):
    def make_postings(day: int, start_id: int):
        return spark.range(start_id, start_id + 200_000).select(
            F.col("id").cast("string"),
            F.lit(march_date(day)).alias("snapshot_date"),
            F.lit("Java").alias("job_name"),
        )

    publish_job_sketches(make_postings(11, 0), str(tmp_path))
    sketches_df = publish_job_sketches(make_postings(12, 100_000), str(tmp_path))

    assert all(len(sketch) < 17_000 for (sketch,) in rows(sketches_df, "sketch"))
    overall = sketches.estimate_postings(sketches_df).where("grain = 'all'").first()
    assert overall.postings == pytest.approx(300_000, rel=0.03)


def test_view_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = """
        SELECT * FROM (SELECT snapshot_date, term, list(views) AS views
                       FROM (SELECT snapshot_date, term, id, max(read_cnt) AS views
                             FROM lake JOIN terms ON text = job_name WHERE read_cnt IS NOT NULL GROUP BY ALL)
                       GROUP BY ALL)
        FULL JOIN found USING (snapshot_date, term)"""
    percentiles_pdf = result(market.approx_view_percentiles(spark, folder))
    for group in quality.select(folder, sql, found=percentiles_pdf).itertuples():
        assert group.postings == len(group.views)
        for quantile, estimate in (
            (0.5, group.p50),
            (0.9, group.p90),
            (0.99, group.p99),
        ):
            assert estimate in group.views
            assert (
                np.mean(group.views < estimate) - 0.01
                <= quantile
                <= np.mean(group.views <= estimate) + 0.01
            )


def test_approximate_recommendations_are_complete_with_accurate_scores_and_high_recall(
    spark,
):
    input_dir = data_dir("sf0.1")
    recommendations_pdf = result(recommendations.recommend_approx(spark, input_dir))
    recall, score_error, expected_count = quality.compute_recall_and_error(
        recommendations_pdf, input_dir
    )
    assert (
        recall >= 0.95
        and score_error <= 1e-5
        and len(recommendations_pdf) == expected_count
    )
    assert_ranked_lists(recommendations_pdf, "user_id", "id", "score", 10)


def test_nearest_neighbour_terms_have_similar_contexts(spark, tmp_path):
    neighbours_pdf = result(
        recommendations.learn_term_vectors(spark, DATA_DIR, str(tmp_path))
    )
    assert (
        quality.compute_context_lift(neighbours_pdf, quality.load_term_lists(DATA_DIR))
        >= 3
    )
    assert_ranked_lists(neighbours_pdf, "term", "neighbour", "similarity", 5)

    vectors_pdf = result(read_published(spark, str(tmp_path)))
    unit = {
        term: vector / np.linalg.norm(vector)
        for term, vector in vectors_pdf.itertuples(index=False)
    }
    cosines = [
        unit[a] @ unit[b]
        for a, b in zip(
            neighbours_pdf["term"], neighbours_pdf["neighbour"], strict=True
        )
    ]
    assert list(neighbours_pdf["similarity"]) == pytest.approx(cosines, abs=1e-6)


@pytest.mark.parametrize(
    ("job_name", "pairs"), [("a", []), ("a,b", [("a", "b"), ("b", "a")])]
)
def test_neighbour_count_is_limited_by_vocabulary_size(
    spark, tmp_path, job_name, pairs
):
    postings = [make_lake_row(str(i), job_name=f"{job_name},rare{i}") for i in range(5)]
    neighbours_df = recommendations.learn_term_vectors(
        spark, write_tables(tmp_path, lake_postings=postings)
    )
    assert rows(neighbours_df, "term", "neighbour") == pairs


def test_term_vectors_depend_on_pass_count_but_not_partition_count(spark, tmp_path):
    def train_embeddings(**config) -> np.ndarray:
        vectors_df = publish_term_vectors(
            read_lake(spark, DATA_DIR), str(tmp_path), Training(**config)
        )
        return np.stack(result(vectors_df).sort_values("term")["embedding"])

    baseline = train_embeddings(passes=2, partitions=1)
    assert (
        np.abs(train_embeddings(passes=2, partitions=8) - baseline).max()
        < 1e-6
        < np.abs(train_embeddings(passes=1) - baseline).mean()
    )


def test_word2vec_recommendations_have_high_skill_overlap(spark, folder):
    recommendations_pdf = result(recommendations.recommend_word2vec(spark, folder))
    assert quality.compute_term_overlap_rate(recommendations_pdf, folder) >= 0.85
    assert_ranked_lists(recommendations_pdf, "user_id", "id", "score", 10)


def test_default_training_config_scales_to_10x_postings(spark):
    input_dir = data_dir("sf0.1")
    neighbours_pdf = result(recommendations.learn_term_vectors(spark, input_dir))
    assert (
        quality.compute_context_lift(neighbours_pdf, quality.load_term_lists(input_dir))
        >= 3
    )
    assert (
        quality.compute_term_overlap_rate(
            result(recommendations.recommend_word2vec(spark, input_dir)), input_dir
        )
        >= 0.85
    )


def test_clusters_are_compact_with_accurate_distances(spark, folder):
    segments_pdf = result(predictions.posting_segments(spark, folder))
    metrics = quality.compute_segment_metrics(segments_pdf, folder)
    assert set(segments_pdf["segment"]) == set(range(12))
    assert (
        metrics["distance_error"] < 1e-9
        and metrics["at_nearest"] >= 0.95
        and metrics["variance_left"] <= 0.5
    )


@pytest.mark.parametrize(("second_job", "segments"), [("SQL", 2), ("Java, cobol", 1)])
def test_clustering_handles_fewer_distinct_postings_than_clusters(
    spark, tmp_path, second_job, segments
):
    postings = [
        make_lake_row(str(i), job_name=["Java", second_job, "cobol"][i % 3])
        for i in range(6)
    ]
    input_dir = write_tables(
        tmp_path,
        lake_postings=postings,
        term_vectors=generate_edge_case_tables()["term_vectors"],
    )
    segments_pdf = result(predictions.posting_segments(spark, input_dir))
    assert (
        len(segments_pdf) == 4
        and segments_pdf["segment"].nunique() == segments
        and segments_pdf["distance"].max() < 1e-9
    )


def test_forecast_outperforms_no_change_baseline(spark):
    assert (
        quality.compute_relative_forecast_error(
            result(predictions.application_forecast(spark, DATA_DIR))
        )
        <= 0.6
    )


def test_forecast_covers_base_day_postings_without_target_leakage(spark, folder):
    lake_df = read_lake(spark, folder)
    forecast_df = forecast.application_forecast(lake_df)
    sql = """SELECT id, max(apply_cnt) FILTER (snapshot_date = '2025-03-16') AS base,
                    coalesce(max(apply_cnt) FILTER (snapshot_date = '2025-03-17'), -1)
             FROM lake GROUP BY id HAVING base IS NOT NULL"""
    expected = sorted(quality.select(folder, sql).itertuples(index=False, name=None))
    assert (
        sorted(rows(forecast_df.fillna(-1), "id", "base_applications", "actual"))
        == expected
    )
    assert all(0 <= value < float("inf") for (value,) in rows(forecast_df, "forecast"))

    perturbed_df = lake_df.withColumn(
        "apply_cnt",
        F.expr("IF(snapshot_date = '2025-03-17', hash(id) % 99, apply_cnt)"),
    )
    assert rows(forecast.application_forecast(perturbed_df), "id", "forecast") == rows(
        forecast_df, "id", "forecast"
    )


def test_forecast_is_empty_with_one_day_of_history(spark):
    assert forecast.application_forecast(
        table(spark, "lake_postings", [make_lake_row("a", apply_cnt=1)])
    ).isEmpty()


def test_role_inference_meets_accuracy_threshold(spark):
    roles_pdf = result(predictions.infer_main_role(spark, DATA_DIR))
    labelled_pdf = roles_pdf.dropna(subset="listed_role")
    assert (
        labelled_pdf["predicted_role"] == labelled_pdf["listed_role"]
    ).mean() >= 0.75
    assert roles_pdf["predicted_role"].isin(set(labelled_pdf["listed_role"])).all()


def predict_roles(spark, *postings) -> dict:
    df = spark.createDataFrame(
        postings, "id string, job_name string, title string, description string"
    )
    return dict(roles.infer_main_role(df).select("id", "predicted_role").collect())


def test_role_inference_has_no_label_leakage(spark):
    others = [
        ("1", "Data, SQL", "data engineer", None),
        ("2", "Web", "web engineer", None),
        ("3", "Web", None, None),
    ]
    for listed_role in ("Data", "Web", "Unique", None):
        predicted = predict_roles(
            spark, ("me", listed_role, "data engineer unique", "unique"), *others
        )
        assert predicted["me"] == "data"


def test_role_inference_falls_back_to_most_common_role_of_other_postings(spark):
    assert predict_roles(spark, ("a", "Web", None, None), ("b", None, "", None)) == {
        "a": None,
        "b": "web",
    }
