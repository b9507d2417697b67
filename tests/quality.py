"""Brute-force quality metrics for queries that have no single correct output."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd

from jobmart.plans.sql import with_shared_ctes
from tests.support import create_duckdb_connection


def select(data_dir: str, sql: str, **dataframes: pd.DataFrame) -> pd.DataFrame:
    """Run SQL in DuckDB against the tables in ``data_dir``, the shared CTEs and the given DataFrames."""
    with create_duckdb_connection(data_dir) as connection:
        for name, df in dataframes.items():
            connection.register(name, df)
        return connection.execute(with_shared_ctes(sql)).df()


def load_term_lists(data_dir: str) -> list[list[str]]:
    """Return the term list of each posting that has at least one term."""
    return select(
        data_dir, "SELECT list(term) AS terms FROM posting_terms GROUP BY id"
    )["terms"].tolist()


def exact_page_rank(
    weights: dict[tuple[str, str], int], damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank by solving its linear system; ``weights`` must contain each edge in both directions."""
    nodes = sorted({src for src, _ in weights})
    node_index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[dst], node_index[src]] = weight
    system = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


def count_cooccurrences(term_lists: list[list[str]]) -> Counter:
    """Count the lists that contain each ordered pair of terms."""
    return Counter(pair for terms in term_lists for pair in permutations(terms, 2))


def compute_context_lift(
    neighbours_df: pd.DataFrame, term_lists: list[list[str]]
) -> float:
    """Return the mean context cosine similarity of neighbour pairs divided by that of all distinct term pairs."""
    term_counts = Counter(term for terms in term_lists for term in terms)
    vocabulary = {
        term: index
        for index, term in enumerate(t for t, n in term_counts.items() if n >= 5)
    }
    assert set(neighbours_df["term"]) == set(vocabulary)
    contexts = np.zeros((len(vocabulary), len(vocabulary)))
    for (a, b), count in count_cooccurrences(term_lists).items():
        if a in vocabulary and b in vocabulary:
            contexts[vocabulary[a], vocabulary[b]] = count
    contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    similarities = contexts @ contexts.T
    neighbour_similarities = similarities[
        neighbours_df["term"].map(vocabulary),
        neighbours_df["neighbour"].map(vocabulary),
    ]
    return (
        neighbour_similarities.mean()
        / similarities[~np.eye(len(vocabulary), dtype=bool)].mean()
    )


def compute_term_overlap_rate(recommendations_df: pd.DataFrame, data_dir: str) -> float:
    """Return the fraction of recommendations whose user and posting share at least one term."""
    sql = "SELECT avg((k.id IS NOT NULL)::INT) FROM found LEFT JOIN keyword_scores k USING (user_id, id)"
    return select(data_dir, sql, found=recommendations_df).iloc[0, 0]


def compute_recall_and_error(
    recommendations_df: pd.DataFrame, data_dir: str
) -> tuple[float, float, int]:
    """Return recall@10 by cosine similarity (allowing ties), the maximum score error and the expected row count."""
    sql = """
        WITH best AS (
            SELECT user_id, min(score) AS tenth, count(*) AS due
            FROM (FROM embedding_scores QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC) <= 10)
            GROUP BY user_id
        )
        SELECT avg((truth.score >= tenth - 1e-5)::INT), max(abs(truth.score - found.score)),
               (SELECT sum(due) FROM best)
        FROM found JOIN embedding_scores truth USING (user_id, id) JOIN best USING (user_id)"""
    return tuple(select(data_dir, sql, found=recommendations_df).iloc[0])


def compute_segment_metrics(
    segments_df: pd.DataFrame, data_dir: str
) -> dict[str, float]:
    """Return the maximum distance error, nearest-centroid assignment rate and unexplained variance ratio."""
    sql = """SELECT vector, segment, distance
             FROM open_postings JOIN vectors ON text = job_name LEFT JOIN found USING (id)
             WHERE list_dot_product(vector, vector) > 0"""
    joined_df = select(data_dir, sql, found=segments_df)
    assert len(joined_df) == len(segments_df) and joined_df["segment"].notna().all()
    vectors = np.stack(joined_df["vector"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    members = defaultdict(list)
    for position, segment in enumerate(joined_df["segment"]):
        members[segment].append(position)
    centroids = {
        segment: vectors[positions].mean(axis=0)
        for segment, positions in members.items()
    }
    assigned_distances = np.linalg.norm(
        vectors - np.stack([centroids[s] for s in joined_df["segment"]]), axis=1
    )
    nearest_distances = np.min(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    return {
        "distance_error": np.abs(assigned_distances - joined_df["distance"]).max(),
        "at_nearest": np.mean(assigned_distances <= nearest_distances + 1e-9),
        "variance_left": (assigned_distances**2).sum()
        / ((vectors - vectors.mean(axis=0)) ** 2).sum(),
    }


def compute_relative_forecast_error(forecasts_df: pd.DataFrame) -> float:
    """Return the forecast's mean absolute error relative to a naive no-change baseline."""
    observed_df = forecasts_df.dropna(subset="actual")
    errors = [
        (observed_df[prediction_col] - observed_df["actual"]).abs().mean()
        for prediction_col in ("forecast", "base_applications")
    ]
    return errors[0] / errors[1]
