"""Tests that indexed search matches brute-force results while scoring only a fraction of all pairs."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.operators import recommend
from jobmart.operators.encoders import MeanOfTerms
from jobmart.operators.matching import get_vacancies
from jobmart.operators.search import sparse
from jobmart.operators.search.cells import (
    Cells,
    CellSearcher,
    fit_centroids,
    assign_to_centroids,
    to_unit_matrix,
)
from jobmart.operators.search.dense import VectorIndex
from jobmart.operators.search.postings import COSINE, JACCARD, SHARED_TERMS, TermIndex
from jobmart.operators.search.shards import SearchMetrics, SearchSettings, visit_shards
from jobmart.operators.snapshots import get_open_postings
from jobmart.plans import recommendations
from jobmart.sources.tables import read_lake, read_profiles, read_table
from tests.support import data_dir, make_lake_row, rows, write_tables

THRESHOLD_TYPE = pa.struct({"score": pa.float64(), "id": pa.string()})


def search(spark, name: str, input_dir: str, search_settings: SearchSettings):
    lake = read_lake(spark, input_dir)
    profiles = read_profiles(spark, input_dir)
    postings = get_open_postings(lake, "job_name", "company_name", "title", "keyword")
    detailed_postings = recommend.with_descriptions(
        postings, read_table(spark, input_dir, "posting_details")
    )
    encoder = MeanOfTerms(read_table(spark, input_dir, "term_vectors"))
    operator, *inputs = {
        "recommend_keyword": (recommend.by_keyword, postings, profiles),
        "recommend_tfidf": (recommend.by_tfidf, postings, profiles),
        "recommend_by_embedding": (recommend.by_embedding, postings, profiles, encoder),
        "recommend_eligible": (
            recommend.eligible_by_embedding,
            get_vacancies(lake),
            profiles,
            encoder,
        ),
        "recommend_from_resume": (
            recommend.by_resume,
            detailed_postings,
            read_table(spark, input_dir, "resumes"),
        ),
        "similar_postings": (recommend.similar_postings, postings),
    }[name]
    return operator(*inputs, settings=search_settings)


@pytest.mark.parametrize(
    "name",
    [
        "recommend_keyword",
        "recommend_tfidf",
        "recommend_from_resume",
        "recommend_by_embedding",
    ],
)
def test_default_candidate_ratio_is_small_and_decreases_with_scale(spark, name):
    ratios = []
    for input_dir in (data_dir("sf0.01"), data_dir("sf0.1")):
        metrics = SearchMetrics(spark)
        search(spark, name, input_dir, SearchSettings(meter=metrics)).write.format(
            "noop"
        ).mode("append").save()
        queries = read_table(
            spark,
            input_dir,
            "resumes" if name == "recommend_from_resume" else "user_profiles",
        )
        ratios.append(
            metrics.met.value
            / queries.count()
            / get_open_postings(read_lake(spark, input_dir), "title").count()
        )
        assert 0 < metrics.scored.value <= metrics.met.value
    assert ratios[1] < min(0.25, 0.7 * ratios[0]), ratios


@pytest.mark.parametrize("count", [1_024, 16_384])
def test_approximate_search_reaches_target_recall_on_unclustered_vectors(spark, count):
    embedding = (
        "transform(sequence(1, 32), axis -> xxhash64(id, axis) / 1e19) AS embedding"
    )
    items = spark.range(count).selectExpr("string(id) AS id", embedding)
    tuning_df, test_df = (
        spark.range(-n, 300 - n).selectExpr("binary(string(id)) AS query", embedding)
        for n in (600, 300)
    )
    index = VectorIndex.build(items)
    metrics = SearchMetrics(spark)

    results = index.nearest(
        test_df,
        10,
        index.probes_for(tuning_df, 10, 0.92),
        settings=SearchSettings(meter=metrics),
    ).collect()

    cosines = (
        to_unit_matrix(test_df.toArrow()["embedding"])
        @ to_unit_matrix(items.toArrow()["embedding"]).T
    )
    kth_scores = np.sort(cosines)[:, -10]
    assert len(results) == 3_000 and metrics.met.value < 0.7 * cosines.size
    assert all(
        abs(row.score - cosines[int(row.query), int(row.id)]) < 1e-6 for row in results
    )
    assert (
        np.mean([row.score >= kth_scores[int(row.query)] - 1e-6 for row in results])
        >= 0.9
    )


def test_compare_recommenders_counts_overlaps_with_one_pass_for_keyword_and_tfidf(
    spark, tmp_path, monkeypatch
):
    """Ten postings require two common skills and one requires a rare skill. The user has all three.

    Keyword search returns the ten common-skill postings. TF-IDF ranks the rare-skill posting first,
    followed by nine of the others. Only the rare-skill posting has an embedding.
    """
    lake = [
        *(make_lake_row(f"p{n}", job_name="java,sql") for n in range(10)),
        make_lake_row("rare", job_name="cobol"),
    ]
    profiles = [{"user_id": 1, "skills": "Java, SQL, COBOL"}, {"user_id": 2}]
    vectors = [{"term": "cobol", "embedding": [1.0]}]
    input_dir = write_tables(
        tmp_path, lake_postings=lake, user_profiles=profiles, term_vectors=vectors
    )
    calls = []
    original_visit_shards = sparse.visit_shards
    monkeypatch.setattr(
        sparse,
        "visit_shards",
        lambda *args: calls.append(1) or original_visit_shards(*args),
    )

    assert rows(recommendations.compare_recommenders(spark, input_dir)) == [
        (1, "embedding", "keyword", 1, 10, 0),
        (1, "embedding", "tfidf", 1, 10, 1),
        (1, "keyword", "tfidf", 10, 10, 9),
        (2, "embedding", "keyword", 0, 0, 0),
        (2, "embedding", "tfidf", 0, 0, 0),
        (2, "keyword", "tfidf", 0, 0, 0),
    ]
    assert len(calls) == 1


def generate_thresholds(rng, scores: np.ndarray) -> list[dict | None]:
    """Generate thresholds for about half the queries, each with an item's score and an ID between two shard IDs."""
    thresholds = [
        {"score": rng.choice(row), "id": f"{rng.integers(len(row)):04}+"}
        for row in scores
    ]
    return [
        threshold if threshold["score"] > 0 and rng.random() < 0.5 else None
        for threshold in thresholds
    ]


def assert_top_k(
    results: pa.Table,
    scores: np.ndarray,
    thresholds: list[dict | None],
    k: int,
    least: float,
) -> None:
    for query, (query_scores, threshold) in enumerate(
        zip(scores, thresholds, strict=True)
    ):
        ranked = sorted(
            (-score, f"{item:04}")
            for item, score in enumerate(query_scores)
            if score > least
        )
        expected = [
            match
            for match in ranked
            if not threshold or match < (-threshold["score"], threshold["id"])
        ][:k]
        assert (
            sorted(
                (-row["score"], row["id"])
                for row in results.to_pylist()
                if row["query"] == query
            )
            == expected
        )


@settings(max_examples=150, deadline=None)
@given(
    st.sampled_from([SHARED_TERMS, JACCARD, COSINE]),
    st.integers(1, 600),
    st.integers(1, 40),
    st.integers(0, 2**16),
)
def test_term_index_returns_top_k_above_threshold_and_breaks_ties_by_smallest_id(
    measure, num_items, num_terms, seed
):
    rng = np.random.default_rng(seed)
    term_mask = rng.random((8 + num_items, num_terms)) < rng.uniform(
        0.5, 3
    ) / np.arange(2, num_terms + 2)
    term_mask[~term_mask.any(axis=1), 0] = True
    weights = (
        term_mask
        * rng.integers(1, 3, term_mask.shape)
        * np.log(np.arange(1, num_terms + 1))
    )
    term_lists = pa.table(
        {
            "terms": [
                [f"t{term}" for term in np.flatnonzero(row_mask)]
                for row_mask in term_mask
            ],
            "weights": [
                values[row_mask]
                for values, row_mask in zip(weights, term_mask, strict=True)
            ],
        }
    )
    overlap = term_mask[:8].astype(float) @ term_mask[8:].T
    sizes = term_mask.sum(axis=1)
    unit_vectors = weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-9
    )
    scores = {
        SHARED_TERMS: overlap,
        JACCARD: overlap / (sizes[:8, None] + sizes[8:] - overlap),
        COSINE: (unit_vectors[:8] @ unit_vectors[8:].T).round(6),
    }[measure]
    thresholds = generate_thresholds(rng, scores)
    k = int(rng.integers(1, 6))

    index = TermIndex(
        term_lists[8:].append_column(
            "id", [[f"{item:04}" for item in range(num_items)]]
        ),
        k,
        [measure],
    )
    results = index(
        term_lists[:8]
        .append_column("query", [range(8)])
        .append_column(measure.name, pa.array(thresholds, THRESHOLD_TYPE))
    )

    assert_top_k(results, scores, thresholds, k, least=0)


@settings(max_examples=100, deadline=None)
@given(
    st.sampled_from([1, 2, 3, 16]),
    st.integers(1, 600),
    st.integers(1, 30),
    st.integers(0, 2**16),
)
def test_cell_searcher_returns_top_k_above_threshold_and_breaks_ties_by_smallest_id(
    dim, num_items, num_cells, seed
):
    rng = np.random.default_rng(seed)
    distinct_vectors = rng.normal(size=(rng.integers(1, 400), dim))
    embeddings = pa.array(
        list(distinct_vectors[rng.integers(len(distinct_vectors), size=8 + num_items)])
    )
    unit_vectors = to_unit_matrix(embeddings)
    centroids = np.vstack(
        [fit_centroids(unit_vectors[8:], num_cells), unit_vectors[:2]]
    )
    cell_ids, angles = assign_to_centroids(unit_vectors[8:], centroids)
    radii = np.array(
        [angles[cell_ids == cell].max(initial=0) for cell in range(len(centroids))]
    )
    scores = (unit_vectors[:8] @ unit_vectors[8:].T).round(6)
    thresholds = generate_thresholds(rng, scores)
    k = int(rng.integers(1, 6))

    items = pa.table(
        {
            "id": [f"{item:04}" for item in range(num_items)],
            "embedding": embeddings[8:],
            "cell": cell_ids,
        }
    )
    searcher = CellSearcher(
        items,
        Cells(centroids, np.bincount(cell_ids, minlength=len(centroids)), radii),
        k,
    )
    results = searcher(
        pa.table(
            {
                "query": range(8),
                "embedding": embeddings[:8],
                "bar": pa.array(thresholds, THRESHOLD_TYPE),
            }
        )
    )

    assert_top_k(results, scores, thresholds, k, least=-2)


def test_candidates_are_limited_to_user_region(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = [
        {"term": f"t{n}", "embedding": rng.normal(size=8).tolist()} for n in range(205)
    ]
    lake = [
        make_lake_row(
            f"p{n}", job_name=f"t{n}", location_name="서울" if n < 200 else "제주"
        )
        for n in range(205)
    ]
    regions = ("제주", "달나라")
    profiles = [
        {"user_id": n, "skills": f"t{n}", "region": regions[n % 2]} for n in range(40)
    ]
    input_dir = write_tables(
        tmp_path, lake_postings=lake, user_profiles=profiles, term_vectors=vectors
    )
    metrics = SearchMetrics(spark)

    results = search(
        spark, "recommend_eligible", input_dir, SearchSettings(meter=metrics)
    ).collect()

    assert {(row.user_id, row.id) for row in results} == {
        (n, f"p{p}") for n in range(0, 40, 2) for p in range(200, 205)
    }
    assert metrics.met.value == len(results)


def test_neighbouring_cells_get_consecutive_ids_for_shard_locality():
    rng = np.random.default_rng(0)
    sample = to_unit_matrix(
        pa.array(
            list(
                np.eye(8)[rng.integers(8, size=2_000)] + rng.normal(0, 0.05, (2_000, 8))
            )
        )
    )
    assert np.count_nonzero(np.diff(fit_centroids(sample, 64).argmax(axis=1))) == 7


def measure_memory(func) -> tuple[int, int]:
    """Call `func` and return the retained and peak Python and NumPy memory in bytes, keeping its result alive."""
    tracemalloc.start()
    try:
        _result = func()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def make_term_list_table(num_rows: int, terms_per_row: int) -> pa.Table:
    rng = np.random.default_rng(0)
    offsets = np.arange(num_rows + 1, dtype=np.int32) * terms_per_row
    terms = rng.integers(50, size=(num_rows, terms_per_row)) + 50 * np.arange(
        terms_per_row
    )
    columns = {
        "terms": pa.array(terms.ravel()).cast("string"),
        "weights": rng.random(terms.size),
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.table({"id": [f"{item:07}" for item in range(num_rows)], **list_columns})


def test_term_index_with_two_measures_has_bounded_peak_memory_per_term():
    items = make_term_list_table(100_000, 10)
    _, peak_bytes = measure_memory(lambda: TermIndex(items, 10, [SHARED_TERMS, COSINE]))
    assert peak_bytes < 90 * 10 * len(items)


def test_task_releases_input_batches_after_loading_shard(spark, monkeypatch):
    items = spark.range(9).selectExpr("string(9 - id) AS id", "0L AS shard")
    queries = spark.sql("SELECT binary('q') AS query, 0L AS shard")
    loaded_ids = []
    tasks = []
    monkeypatch.setattr(
        type(items),
        "mapInArrow",
        lambda df, search_fn, _: tasks.append((df.toArrow(), search_fn)),
    )
    visit_shards(
        queries,
        items,
        {0: 1},
        lambda shard: loaded_ids.append(shard["id"].to_pylist()) or pa.table,
        "",
        SearchSettings(),
    )
    ((task_input, search_fn),), payload_refs = tasks, []

    def generate_batches():
        for batch in task_input.to_batches(3):
            payload = np.arange(len(batch))
            payload_refs.append(weakref.ref(payload))
            yield batch.append_column("payload", pa.array(payload))

    output_batches = search_fn(generate_batches())
    assert len(next(output_batches)) == 1 and loaded_ids == [list("123456789")]
    assert [ref() is None for ref in payload_refs] == [True, True, True, False]


def test_query_batch_peak_memory_is_bounded_with_many_cells():
    rng = np.random.default_rng(0)
    embeddings = pa.array(list(rng.normal(size=(4_000, 8))))
    centroids = to_unit_matrix(embeddings)[:1_000]
    cell_ids, _ = assign_to_centroids(to_unit_matrix(embeddings), centroids)
    items = pa.table(
        {
            "id": [f"{item:04}" for item in range(4_000)],
            "embedding": embeddings,
            "cell": cell_ids,
        }
    )
    searcher = CellSearcher(
        items, Cells(centroids, np.bincount(cell_ids), np.ones(1_000)), 3
    )
    queries = pa.table(
        {
            "query": range(1_000),
            "embedding": embeddings[:1_000],
            "bar": pa.nulls(1_000, THRESHOLD_TYPE),
        }
    )
    _, peak_bytes = measure_memory(lambda: searcher(queries))
    assert peak_bytes < 2**25


def test_index_of_short_term_lists_retains_no_python_object_per_item():
    items = make_term_list_table(100_000, 1)
    retained_bytes, _ = measure_memory(lambda: TermIndex(items, 6, [JACCARD]))
    assert retained_bytes < 70 * len(items)


def test_long_term_lists_are_scored_without_sorting_or_searching_posting_lists(
    monkeypatch,
):
    term_lists = make_term_list_table(5_050, 40)
    input_sizes = []
    index = TermIndex(term_lists[50:], 10, [COSINE])
    queries = (
        term_lists[:50]
        .append_column("query", [range(50)])
        .append_column(COSINE.name, pa.nulls(50, THRESHOLD_TYPE))
    )
    argsort = np.argsort
    searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "argsort",
        lambda arr, **kwargs: input_sizes.append(len(arr)) or argsort(arr, **kwargs),
    )
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda keys, arr: input_sizes.append(len(arr)) or searchsorted(keys, arr),
    )
    assert len(index(queries)) == 500 and max(input_sizes) <= 50 * 40
