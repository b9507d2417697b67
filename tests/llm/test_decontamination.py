import re

import pyarrow as pa
import pytest

from jobmart.llm.batches import WordIndex
from jobmart.llm.decontamination import (
    drop_contaminated,
    find_benchmark_overlap,
    winnow,
)
from tests.llm.corpus import (
    ascii_lower,
    get_covered_positions,
    create_documents_df,
    expand_spans,
    generate_text,
    runs,
    to_multiset,
    with_edge_case_rows,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlap(
    text: str | None, items: list
) -> tuple[int, list[int], list[int]]:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if item_words := split_words(item_text):
            ngram_size = min(10, len(item_words))
            positions = get_covered_positions(
                words, ngram_size, set(runs(item_words, ngram_size)).__contains__
            )
            matched_positions |= positions
            matched_ids |= {item_id} if positions and item_id is not None else set()
    return len(words), sorted(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("filter_bits", [64, 2**26])
def test_overlap_matches_reference_regardless_of_filter_size(spark, filter_bits):
    question = generate_text(1, 40).split()
    items = [
        *enumerate(
            [
                " ".join(question),
                " ".join(question[20:]),
                "Two words",
                "École",
                "ha " * 12,
                None,
                "?!",
            ]
        ),
        (0, "a second text under one id"),
        (None, "item without any id"),
    ]
    rows = with_edge_case_rows(
        [
            *(
                f"{generate_text(10 + i, i)} {'-'.join(question[i : i + 10]).upper()} {generate_text(50, 5)}"
                for i in range(31)
            ),
            " ".join(question[:9]) + " break " + " ".join(question[9:18]),
            "two  WORDS, two words; École école École École",
            "ha " * 9,
            "ha " * 3000,
            "A second text under one id. Item without any id.",
            generate_text(2, 30_000) + " " + " ".join(question),
        ]
    )
    benchmark_df = create_documents_df(spark, items, "item_id")
    results = find_benchmark_overlap(
        create_documents_df(spark, rows), benchmark_df, filter_bits=filter_bits
    ).collect()
    actual = [
        (row.doc_id, row.n_words, expand_spans(row.spans), row["items"])
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *reference_overlap(text, items)) for doc_id, text in rows
    )
    assert all(
        row.n_hit == sum(end - start for start, end in row.spans) for row in results
    )


def test_shared_prompt_matches_all_benchmark_items(spark):
    prompt = generate_text(1, 40)
    docs, items = (
        [(i, f"{prompt} {generate_text(base_seed + i, 12)}") for i in range(1_200)]
        for base_seed in (10_000, 20_000)
    )
    overlap_df = find_benchmark_overlap(
        create_documents_df(spark, docs), create_documents_df(spark, items, "item_id")
    )
    assert overlap_df.where("n_hit >= 40 AND size(items) = 1200").count() == 1_200


def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "the leaked answer"),
            (1, "clean"),
            (2, None),
            (None, "leaked answer"),
            (None, "clean"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_documents_df(spark, [(1, "Leaked answer")], "item_id")
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        [(1, "clean"), (2, None), (None, "clean")]
    )


def test_empty_inputs_have_no_overlap(spark):
    rows, empty_rows = [(1, "some words")], []
    assert (
        find_benchmark_overlap(
            create_documents_df(spark, rows),
            create_documents_df(spark, empty_rows, "item_id"),
        )
        .first()
        .n_hit
        == 0
    )
    assert (
        find_benchmark_overlap(
            create_documents_df(spark, empty_rows),
            create_documents_df(spark, rows, "item_id"),
        ).collect()
        == []
    )


def test_winnowing_covers_all_ngrams_with_about_a_third_as_many_fingerprints():
    fingerprints, _, counts = winnow(WordIndex(pa.array([generate_text(1, 3009)])), 10)
    assert counts.sum() == 3000 and len(fingerprints) < 1100
