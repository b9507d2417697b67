"""Tests for encoders backed by a term vector table of any size, a language model or a plain function."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from jobmart.functions.times import Snapshot
from jobmart.jobs.recommendations import publish_recommendations
from jobmart.operators.encoders import LanguageModelEncoder, MeanOfTerms, embed_texts
from jobmart.plans.recommendations import recommend_by_embedding
from jobmart.sources.files import read_published
from jobmart.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    data_dir,
    make_lake_row,
    march_date,
    rows,
    table,
)

# Synthetic vocabulary and token embeddings. Padding tokens also map to the first entry.
TOKEN_EMBEDDINGS = {
    "[UNK]": [9, 9],
    ",": [0, 0],
    "java": [1, 0],
    "sql": [0, 1],
    "spark": [3, 3],
}


def encode_protobuf(*fields) -> bytes:
    """Encode (field number, value) pairs as protobuf. Integer values and byte lengths must be below 128."""
    parts = []
    for field_number, value in fields:
        data = value.encode() if isinstance(value, str) else value
        encoded = (
            [field_number << 3, data]
            if isinstance(data, int)
            else [field_number << 3 | 2, len(data), *data]
        )
        parts.append(bytes(encoded))
    return b"".join(parts)


@pytest.fixture
def model_dir(tmp_path):
    """Write an ONNX embedding lookup model and its tokenizer, and return their directory."""
    weights = np.array(list(TOKEN_EMBEDDINGS.values()), np.float32)
    graph = encode_protobuf(
        (1, encode_protobuf((1, "w"), (1, "input_ids"), (2, "y"), (4, "Gather"))),
        (
            5,
            encode_protobuf(
                (1, len(weights)), (1, 2), (2, 1), (8, "w"), (9, weights.tobytes())
            ),
        ),
        (
            11,
            encode_protobuf(
                (1, "input_ids"), (2, encode_protobuf((1, encode_protobuf((1, 7)))))
            ),
        ),
        (
            12,
            encode_protobuf(
                (1, "y"), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
            ),
        ),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: index for index, token in enumerate(TOKEN_EMBEDDINGS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path)


def test_language_model_pools_all_tokens_when_text_exceeds_max_tokens(spark, model_dir):
    texts_df = spark.createDataFrame(
        [("Java",), ("SQL, java,Spark",), (" ",)], "text string"
    )
    encoded_df = embed_texts(
        texts_df, LanguageModelEncoder(spark, model_dir, max_tokens=2)
    )
    assert rows(encoded_df, "text", "embedding") == [
        (" ", None),
        ("Java", [1, 0]),
        ("SQL, java,Spark", [0.8, 0.8]),
    ]


def test_recommendations_accept_encoder_snapshot_and_k_and_overwrite_previous_output(
    spark, tmp_path
):
    def encode_by_term_count(term_sets_df):
        return term_sets_df.withColumn(
            "embedding", F.array(F.lit(2.0), F.array_size("terms").cast("double"))
        )

    postings = [
        make_lake_row("one", 11, job_name="a"),
        make_lake_row("two", 11, job_name="a,b"),
        make_lake_row("later", 12),
    ]
    lake_df = table(spark, "lake_postings", postings)
    profiles_df = table(spark, "user_profiles", [{"user_id": 1, "skills": "x,y"}])

    publish_recommendations(lake_df, profiles_df, encode_by_term_count, str(tmp_path))
    assert rows(read_published(spark, str(tmp_path)), "id") == [("later",)]
    publish_recommendations(
        lake_df,
        profiles_df,
        encode_by_term_count,
        str(tmp_path),
        Snapshot(march_date(11), 10),
        k=1,
    )
    assert rows(read_published(spark, str(tmp_path))) == [(1, 1, "two", 1.0)]


def test_broadcast_term_vectors_match_join_exactly_and_avoid_shuffle(spark):
    rng = np.random.default_rng(0)
    term_vectors = {
        f"t{index:02}": rng.normal(size=3).astype(np.float32).tolist()
        for index in range(40)
    }
    vector_rows = [*term_vectors.items(), ("blank", None), (None, [1.0] * 3)]
    vectors_df = spark.createDataFrame(
        vector_rows, "term string, embedding array<float>"
    )
    term_sets = [
        [],
        ["blank"],
        ["unknown"],
        ["blank", "t07", "unknown"],
        *(sorted(term_vectors)[::step] for step in (1, 3, 39)),
    ]
    term_sets_df = spark.createDataFrame(
        [(terms,) for terms in term_sets], "terms array<string>"
    ).coalesce(2)

    broadcast_df, joined_df = (
        MeanOfTerms(vectors_df, threshold)(term_sets_df) for threshold in (2_000, 1_000)
    )
    assert broadcast_df.dtypes == joined_df.dtypes and rows(broadcast_df) == rows(
        joined_df
    )
    for terms, known_terms, embedding in broadcast_df.collect():
        vectors = [term_vectors[term] for term in terms if term in term_vectors]
        assert known_terms == len(vectors) and embedding == (
            pytest.approx(np.mean(vectors, axis=0)) if vectors else None
        )
    broadcast_plan, join_plan = (
        df.dropna()._jdf.queryExecution().executedPlan().toString()
        for df in (broadcast_df, joined_df)
    )
    assert (
        "Exchange" not in broadcast_plan
        and broadcast_plan.count("ArrowEvalPython") == 1
        and "Exchange" in join_plan
    )


def test_term_vectors_above_broadcast_threshold_produce_same_recommendations(spark):
    input_dir = data_dir("sf0.001")
    encoder = MeanOfTerms(
        read_table(spark, input_dir, "term_vectors"), broadcast_bytes=0
    )
    assert assert_matches_sql(
        recommend_by_embedding(spark, input_dir, encoder=encoder),
        "recommend_by_embedding",
        input_dir,
    )
