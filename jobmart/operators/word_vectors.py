"""Job and skill embeddings trained on term co-occurrence in postings.

Implements Word2Vec's skip-gram with negative sampling (Mikolov et al., 2013). The loss depends on the postings
only through term co-occurrence counts, so Spark computes those once and training never rereads the postings.
Passes alternate between the two embedding matrices: one stays fixed while each task updates its own terms'
rows in the other. No two tasks update the same vector, so the result is independent of the partition count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from jobmart.functions.text import to_term_set
from jobmart.operators.ranking import top_k
from jobmart.operators.search.dense import VectorIndex
from jobmart.operators.search.shards import query_key
from jobmart.runtime import (
    collect_bounded,
    create_local_df,
    materialize,
    get_parallelism,
    register_pickle_by_value,
)
from jobmart.schemas import LONG, STRING, make_struct

register_pickle_by_value(__name__)

TERM_VECTOR_SCHEMA = make_struct(term=STRING, embedding=ArrayType(DoubleType()))

# Limit on vocabulary size times dimensions, since the vocabulary and its vectors are broadcast to every task.
MAX_MODEL_VALUES = 2**24

_NEGATIVE_SAMPLE_DRAWS = 2_048
_PAIR_BATCH_SIZE = 2**16
_STEPS, _STEP_SIZE, _PRIOR = 30, 0.1, 2.0


@dataclass(frozen=True)
class Training:
    """Settings for training term vectors. ``partitions`` defaults to the number of cores in the cluster."""

    dimensions: int = 32
    min_postings: int = 5
    window: int = 8
    negatives: float = 1.0
    passes: int = 4
    partitions: int | None = None
    seed: int = 7


def _count_cooccurrences(term_sets: DataFrame, window: int) -> DataFrame:
    """Count ``term`` and ``context`` pairs within a circular ``window`` over each hash-shuffled term set."""
    shuffled_terms_sql = (
        "sort_array(transform(terms, term -> (xxhash64(term, draw), term))).term"
    )
    window_offsets_sql = f"filter(sequence(1, size(terms) - 1), step -> least(step, size(terms) - step) <= {window})"
    return (
        term_sets.where("size(terms) > 1")
        .withColumn("draw", F.xxhash64("terms"))
        .selectExpr(
            f"{shuffled_terms_sql} AS ring",
            f"{window_offsets_sql} AS steps",
            "postings",
        )
        .selectExpr("*", "posexplode(ring) AS (place, term)")
        .withColumn("step", F.explode("steps"))
        .groupBy("term", F.expr("ring[(place + step) % size(ring)] AS context"))
        .agg(F.sum("postings").alias("together"))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_term_vectors(
    rows: pa.RecordBatch,
    target_vectors: np.ndarray,
    context_vectors: np.ndarray,
    negative_rates: np.ndarray,
) -> np.ndarray:
    """Return updated vectors for a batch of terms by running Adam on their part of the loss.

    Each row has a term's vocabulary index (``number``) and its ``contexts``. ``negative_rates`` is the
    expected number of times each term is drawn as a negative sample per observed pair.
    """
    lengths = np.asarray(pc.list_value_length(rows["contexts"]))
    context_ids, counts = map(np.asarray, rows["contexts"].flatten().flatten())
    offsets = np.cumsum(lengths) - lengths
    positive_vectors = context_vectors[context_ids]
    negative_vectors = context_vectors[negative_rates > 0]
    negative_counts = np.outer(
        np.add.reduceat(counts, offsets), negative_rates[negative_rates > 0]
    )
    vectors = target_vectors[np.asarray(rows["number"])]
    first_moment = np.zeros_like(vectors)
    second_moment = np.zeros((len(vectors), 1))
    for step in range(1, _STEPS + 1):
        positive_weights = counts * _sigmoid(
            -np.einsum(
                "ij,ij->i", np.repeat(vectors, lengths, axis=0), positive_vectors
            )
        )
        negative_weights = negative_counts * _sigmoid(vectors @ negative_vectors.T)
        gradient = (
            np.add.reduceat(positive_weights[:, None] * positive_vectors, offsets)
            - negative_weights @ negative_vectors
            - _PRIOR * vectors
        )
        first_moment = 0.7 * first_moment + 0.3 * gradient
        second_moment = 0.9 * second_moment + 0.1 * (gradient**2).mean(
            axis=1, keepdims=True
        )
        learning_rate = (
            _STEP_SIZE
            * (1 - step / (_STEPS + 1))
            * np.sqrt(1 - 0.9**step)
            / (1 - 0.7**step)
        )
        vectors = vectors + learning_rate * first_moment / np.sqrt(
            second_moment + 1e-12
        )
    return vectors


def _run_training_pass(
    contexts: DataFrame,
    target_vectors: np.ndarray,
    context_vectors: np.ndarray,
    negative_rates: np.ndarray,
) -> np.ndarray:
    broadcast_model = contexts.sparkSession.sparkContext.broadcast(
        (target_vectors, context_vectors, negative_rates)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cumulative_costs = np.cumsum(
                np.asarray(pc.list_value_length(batch["contexts"]))
                + _NEGATIVE_SAMPLE_DRAWS // 32
            )
            boundaries = [
                0,
                *np.flatnonzero(np.diff(cumulative_costs // _PAIR_BATCH_SIZE)) + 1,
                len(batch),
            ]
            for rows in (
                batch[start:end]
                for start, end in zip(boundaries, boundaries[1:], strict=False)
            ):
                yield pa.record_batch(
                    {
                        "number": rows["number"],
                        "vector": list(fit_term_vectors(rows, *broadcast_model.value)),
                    }
                )

    fitted = contexts.mapInArrow(
        fit_partition, "number long, vector array<double>"
    ).toArrow()
    broadcast_model.unpersist()
    vectors = target_vectors.copy()
    vectors[np.asarray(fitted["number"])] = np.asarray(
        pc.list_flatten(fitted["vector"])
    ).reshape(-1, target_vectors.shape[1])
    return vectors


def learn_term_vectors(postings: DataFrame, config: Training = Training()) -> DataFrame:
    """Train a Word2Vec ``embedding`` for each ``term`` in the ``job_name`` of at least ``min_postings`` postings.

    A term that never co-occurs with another keeps its random initialization. Raises ``ValueError`` if the
    vocabulary exceeds ``MAX_MODEL_VALUES / dimensions`` terms; increase ``min_postings`` in that case.
    """
    spark = postings.sparkSession
    term_sets = materialize(
        postings.groupBy(to_term_set("job_name").alias("terms")).agg(
            F.count("*").alias("postings")
        )
    )
    term_counts = (
        term_sets.select(F.explode("terms").alias("term"), "postings")
        .groupBy("term")
        .sum("postings")
    )
    frequent_terms = term_counts.where(F.col("sum(postings)") >= config.min_postings)
    vocabulary = dict(
        sorted(collect_bounded(frequent_terms, MAX_MODEL_VALUES // config.dimensions))
    )
    if not vocabulary:
        return create_local_df(spark, [], TERM_VECTOR_SCHEMA)

    term_ids = F.broadcast(
        create_local_df(
            spark, enumerate(vocabulary), make_struct(number=LONG, term=STRING)
        )
    )
    contexts = materialize(
        _count_cooccurrences(term_sets, config.window)
        .join(term_ids, "term")
        .join(term_ids.toDF("other", "context"), "context")
        .repartition(config.partitions or get_parallelism(spark), "number")
        .groupBy("number")
        .agg(F.expr("sort_array(collect_list((other, together))) AS contexts"))
    )

    rng = np.random.default_rng(config.seed)
    cumulative_weights = np.cumsum(np.array(list(vocabulary.values())) ** 0.75)
    target_vectors, context_vectors = rng.normal(
        0, config.dimensions**-0.5, (2, len(vocabulary), config.dimensions)
    )
    for _ in range(config.passes):
        # Draw negatives from the noise distribution by systematic sampling; all terms in a pass share them.
        negative_ids = np.searchsorted(
            cumulative_weights,
            (np.arange(_NEGATIVE_SAMPLE_DRAWS) + rng.random())
            / _NEGATIVE_SAMPLE_DRAWS
            * cumulative_weights[-1],
        )
        negative_rates = (
            np.bincount(negative_ids, minlength=len(vocabulary))
            * config.negatives
            / _NEGATIVE_SAMPLE_DRAWS
        )
        target_vectors, context_vectors = context_vectors, _run_training_pass(
            contexts, target_vectors, context_vectors, negative_rates
        )
    return create_local_df(
        spark,
        zip(vocabulary, target_vectors + context_vectors, strict=True),
        TERM_VECTOR_SCHEMA,
    )


def find_nearest_terms(term_vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return each term's ``k`` nearest neighbours by cosine similarity, excluding the term itself."""
    vectors = term_vectors.withColumn("query", query_key("term"))
    index = VectorIndex.build(vectors.selectExpr("term AS id", "embedding"))
    matches = index.nearest(vectors.select("query", "embedding"), k + 1)
    neighbours = (
        vectors.select("query", "term")
        .join(
            matches.selectExpr("query", "id AS neighbour", "score AS similarity"),
            "query",
        )
        .where("term <> neighbour")
    )
    return top_k(neighbours, ["term"], [F.desc("similarity"), "neighbour"], k).select(
        "term", "rank", "neighbour", "similarity"
    )
