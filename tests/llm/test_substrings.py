from collections import Counter

import pyarrow as pa
import pytest

from jobmart.llm import butterfly, substrings
from jobmart.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    get_covered_positions,
    create_documents_df,
    expand_spans,
    generate_text,
    runs,
    split,
    to_multiset,
    with_edge_case_rows,
)


@pytest.mark.parametrize(
    ("window", "counters_per_byte", "fan_out"),
    [(35, 1, 512), (2, 0.001, 512), (35, 1, 3)],
)
def test_removes_repeated_windows_even_with_saturated_sketch(
    spark, monkeypatch, window, counters_per_byte, fan_out
):
    monkeypatch.setattr(butterfly, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(substrings, "_COUNTERS_PER_TEXT_BYTE", counters_per_byte)
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 34)
    rows = with_edge_case_rows(
        [
            *(
                f"{generate_text(10 + n, n)}\n{passage}  {generate_text(50 + n, 20 - n)}"
                for n in range(21)
            ),
            *(
                f"{generate_text(100 + n, 40)} x{n} {short_passage} y{n}"
                for n in range(3)
            ),
            f"{generate_text(3, 35)} between {generate_text(3, 35)}",
            "again " * 36,
            passage.upper(),
            generate_text(4, 30_000) + " " + generate_text(5, 35),
            generate_text(5, 35).replace(" ", "\t\n"),
        ]
    )
    ngram_counts = Counter(
        ngram for _, text in rows for ngram in runs(split(text), window)
    )
    expected = []
    for doc_id, text in rows:
        removed_positions = get_covered_positions(
            split(text), window, lambda ngram: ngram_counts[ngram] > 1
        )
        remaining_words = [
            word
            for position, word in enumerate(split(text))
            if position not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(split(text)),
                len(removed_positions),
                remaining_words,
                sorted(removed_positions),
            )
        )
    results = remove_repeated_passages(
        create_documents_df(spark, rows), window, block_bytes=20_000
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            split(row.text),
            expand_spans(row.removed_spans),
        )
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert {row.text for row in results if not row.n_removed} <= {
        text for _, text in rows
    }


def test_preserves_remaining_whitespace_and_other_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, " a\tb c d\n\ne "), (2, "x b c d "), (3, None)]
    ).withColumnRenamed("kept", "n_words")
    cleaned_df = remove_repeated_passages(docs_df, 3)
    assert cleaned_df.columns == [
        *docs_df.drop("n_words").columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert {(row.doc_id, row.text, row["a.b"]) for row in cleaned_df.collect()} == {
        (1, " a\te ", "a.b"),
        (2, "x", None),
        (3, None, "a.b"),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_merged_sketch_flags_all_repeats_with_few_false_positives():
    texts = [[generate_text(n, 2000), generate_text(99, 100)] for n in range(2)]
    blocks = [
        pa.table({"block": [block_id] * 2, "text": block_texts})
        for block_id, block_texts in enumerate(texts)
    ]
    layout = substrings._Layout(
        window=35, blocks=2, network=butterfly.Butterfly(1, 1), shard_width=25_000
    )
    sketches = pa.concat_tables(
        substrings._build_sketch(block, layout) for block in blocks
    )
    responses = layout.network.answer(layout.counter_keys, sketches)
    hashes = substrings._hash_windows(blocks[0], 35)[1]
    assert (
        66
        <= len(
            substrings._estimate_repeated_windows(hashes, responses.slice(0, 1), layout)
        )
        < 66 + 0.05 * 2000
    )


@pytest.mark.parametrize("text_bytes", [30 * 10**9, 3 * 10**12, 10**14])
def test_messages_per_block_are_bounded_regardless_of_corpus_size(text_bytes):
    layout = substrings._Layout.sized_for(text_bytes, 35, 6 * 2**20)
    messages = substrings._build_sketch(
        pa.table({"block": [layout.blocks - 1], "text": [generate_text(1, 30_000)]}),
        layout,
    )
    assert len(messages) <= butterfly.MAX_FAN_OUT and layout.network.levels <= 2
    assert layout.blocks <= layout.network.nodes < 1.1 * layout.blocks
