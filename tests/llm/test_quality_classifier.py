import math

import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm.additive_model import AdditiveModel, BoostingConfig, fit
from jobmart.llm.quality_classifier import score_quality, train_quality_model
from jobmart.llm.text_features import FEATURES, measure
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)


def test_learns_interaction_only_with_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_accuracy(model: AdditiveModel) -> float:
        return np.mean((model.probability(features[4000:]) >= 0.5) == labels[4000:])

    pairwise_model = fit(features[:4000], labels[:4000], BoostingConfig(pairs=1))
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.95
    )
    assert (
        compute_accuracy(fit(features[:4000], labels[:4000], BoostingConfig(pairs=0)))
        < 0.6
    )
    assert np.array_equal(
        AdditiveModel.from_json(pairwise_model.to_json()).probability(features),
        pairwise_model.probability(features),
    )


def test_predictions_match_row_by_row_boosting():
    """With binary features, each tree is a single split between the two values."""
    rng = np.random.default_rng(1)
    features = rng.integers(0, 2, (300, 3)).astype(float)
    labels = (features @ [2.0, -1.0, 0.5] + rng.logistic(size=300) > 0.7).astype(float)
    log_odds = [math.log((labels.sum() + 1) / (301 - labels.sum()))] * 300
    for feature in [0, 1, 2] * 5:
        for value in (0, 1):
            leaf_rows = [row for row in range(300) if features[row, feature] == value]
            probabilities = [1 / (1 + math.exp(-log_odds[row])) for row in leaf_rows]
            step = (labels[leaf_rows].sum() - sum(probabilities)) / (
                sum(p * (1 - p) for p in probabilities) + 1
            )
            for row in leaf_rows:
                log_odds[row] += 0.08 * step
    model = fit(features, labels, BoostingConfig(rounds=5, pairs=0))
    assert model.probability(features) == pytest.approx(
        [1 / (1 + math.exp(-value)) for value in log_odds]
    )


def test_features_are_independent_of_other_texts_in_batch():
    text = "Go go go go!\nGo go go go!\n7 |"
    single_features = measure(pa.array([text]))[0]
    batch_features = measure(pa.array(["go go", None, text, "", "Go go go go!"]))
    assert (
        np.array_equal(single_features, batch_features[2])
        and not batch_features[[1, 3]].any()
    )
    expected = {
        "log_words": math.log(11),
        "distinct_word_share": 0.5,
        "top_word_share": 0.4,
        "stutter_share": 0.2,
        "repeated_trigram_share": 0.2,
        "repeated_line_share": 1 / 3,
        "bar_share": 1 / len(text),
    }
    assert {
        name: single_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    # Every other text is deliberately corrupted to create low-quality examples.
    transforms = (str, str.upper, str, lambda text: text.replace(" ", " | "))
    rows = with_edge_case_rows(
        [
            *(transforms[n % 4](generate_text(n, 40 + n)) for n in range(200)),
            generate_text(1, 30_000),
        ]
    )
    label_rows = [
        *((n, 1 - n % 2) for n in range(120)),
        (0, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (None, 1),
        (5000, 1),
    ]
    docs_df = create_documents_df(spark, rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    scores = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, max_rows=100)
    ).collect()
    assert to_multiset((row.doc_id,) for row in scores) == to_multiset(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(
        (row.score >= 0.5) == (row.doc_id % 2 == 0)
        for row in scores
        if row.doc_id in range(120, 201)
    )


def test_score_defaults_to_half_without_labels(spark):
    docs_df = create_documents_df(spark, [(1, "text")])
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    model = train_quality_model(docs_df, labels_df)
    assert score_quality(docs_df, model).first().score == 0.5
    assert score_quality(create_documents_df(spark, []), model).collect() == []
