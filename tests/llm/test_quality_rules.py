import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmart.llm.quality_rules import (
    LANGUAGE_REFERENCES,
    QualityRules,
    drop_low_quality,
    fit_language_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpus import (
    get_covered_positions,
    create_documents_df,
    generate_text,
    runs,
    split,
    to_multiset,
    with_edge_case_rows,
)

# Valid text, plus variants deliberately corrupted to trigger rejections.
VALID_TEXT = generate_text(1, 300)
EXPECTED_REJECTION_REASONS = {
    VALID_TEXT: None,
    generate_text(2, 50): None,
    generate_text(3, 30_000): None,
    generate_text(2, 49): "too_short",
    f"{generate_text(4, 60)} {generate_text(5, 31)} {generate_text(5, 31)}": "repetitive",
    VALID_TEXT.upper(): "unusual_characters",
    VALID_TEXT.replace(" ", "### "): "unusual_characters",
    " ".join(word for word in VALID_TEXT.split() if len(word) > 4): "unusual_words",
}


def reference_quality_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigram_counts = Counter(runs(words, 3))
    n_repeated_words = len(
        get_covered_positions(words, 3, lambda trigram: trigram_counts[trigram] > 1)
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def reference_language_check(text: str) -> tuple[bool, float, float]:
    """Return whether a text of 200+ characters matches a language, and its distances to the best match."""

    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        class_matches = (
            category[0] in "LM" and category != "Lu",
            category == "Lu",
            category[0] == "N",
            character in " \n",
            character in ".,",
        )
        return (*class_matches, True).index(True)

    def compute_js_distance(observed: list[float], expected: list[float]) -> float:
        pairs = [*zip(observed, expected), *zip(expected, observed)]
        return math.sqrt(
            sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p > 0) / 2
        )

    words = split(text)
    class_counts = Counter(map(classify_character, text))
    candidates = []
    for reference in LANGUAGE_REFERENCES:
        text_freqs = [words.count(word) / len(words) for word in reference.words]
        reference_freqs = list(reference.words.values())
        word_distance = compute_js_distance(
            [*text_freqs, 1 - sum(text_freqs)],
            [*reference_freqs, 1 - sum(reference_freqs)],
        )
        class_distance = compute_js_distance(
            [class_counts[index] / len(text) for index in range(6)], reference.classes
        )
        has_unusual_words = len(
            words
        ) >= 100 and word_distance**2 > 0.25**2 + 4 / len(words)
        candidates.append(
            (has_unusual_words, class_distance > 0.25, word_distance, class_distance)
        )
    return not any(min(candidates)[:2]), *min(candidates)[2:]


def test_counts_and_rejection_reasons_match_reference(spark):
    rows = with_edge_case_rows(
        [
            *EXPECTED_REJECTION_REASONS,
            "a a a",
            "a a a a",
            "a b\n \n \na b\na b \na b\r\n<&>😀",
            "x " * 20_000,
        ]
    )
    quality_df = evaluate_quality(create_documents_df(spark, rows))
    actual = quality_df.collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    rows_by_id = {row.doc_id: row for row in actual}
    assert [
        rows_by_id[doc_id].rejected_for
        for doc_id in range(len(EXPECTED_REJECTION_REASONS))
    ] == list(EXPECTED_REJECTION_REASONS.values())
    assert (
        all(row.kept == (row.rejected_for is None) for row in actual)
        and rows_by_id[0].language == "en"
    )
    for doc_id, text in enumerate(EXPECTED_REJECTION_REASONS):
        if not (row := rows_by_id[doc_id]).base_failed:
            assert (row.kept, row.word_distance, row.class_distance) == pytest.approx(
                reference_language_check(text)
            )
    assert not re.search(
        "Python|Arrow|Pandas",
        quality_df._jdf.queryExecution().optimizedPlan().toString(),
    )


def test_keeps_valid_rows_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, VALID_TEXT),
            (1, VALID_TEXT),
            (None, VALID_TEXT),
            (2, None),
            (3, VALID_TEXT.upper()),
        ],
    )
    valid_df = drop_low_quality(docs_df)
    assert valid_df.columns == docs_df.columns
    assert to_multiset(valid_df.select("doc_id").collect()) == to_multiset(
        [(1,), (1,), (None,)]
    )
    assert drop_low_quality(create_documents_df(spark, [])).collect() == []


def test_fitted_reference_accepts_new_language(spark):
    cyrillic = str.maketrans(
        "etaoinshrdlucmfwETAOINSHRDLUCMFW", "етаоинсхрдлуцмфвЕТАОИНСХРДЛУЦМФВ"
    )
    training_rows = [
        ("xx", generate_text(7, 3000).translate(cyrillic)),
        ("en", generate_text(7, 3000)),
        ("none", None),
        (None, VALID_TEXT),
    ]
    references = fit_language_references(
        spark.createDataFrame(training_rows, "lang string, text string")
    )
    assert [(reference.language, len(reference.words)) for reference in references] == [
        ("en", 30),
        ("xx", 30),
    ]
    docs_df = create_documents_df(spark, [(1, VALID_TEXT.translate(cyrillic))])
    assert evaluate_quality(docs_df).select("rejected_for", "language").first() == (
        "unusual_words",
        None,
    )
    assert evaluate_quality(docs_df, QualityRules(references=references)).select(
        "kept", "language"
    ).first() == (True, "xx")


def test_jensen_shannon_distance_matches_known_values(spark):
    distributions = ([1.0, 0.0], [0.0, 1.0], [0.5, 0.5])
    distances_df = spark.range(1).select(
        *(
            jensen_shannon_distance(F.lit([1.0, 0.0]), F.lit(distribution))
            for distribution in distributions
        )
    )
    assert list(distances_df.first()) == pytest.approx([0, 1, 0.557923], abs=1e-6)
