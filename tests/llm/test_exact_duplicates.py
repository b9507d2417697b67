import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobmart.llm import golomb
from jobmart.llm.exact_duplicates import (
    Exchange,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    flag_duplicate_candidates,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    to_multiset,
    with_edge_case_rows,
)

LONG_TEXT = generate_text(1, 100_000)
ROWS = [
    *with_edge_case_rows(
        [
            "a b",
            "a \t\r\nb",
            "a\vb",
            " a b",
            "a b ",
            "A b",
            "a b",
            LONG_TEXT,
            LONG_TEXT + ".",
            LONG_TEXT,
            "\n",
            "no id",
        ]
    ),
    *((1_000 + i, generate_text(i % 150, 5)) for i in range(200)),
    (None, "only without an id"),
]


def reference_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = []
    for text, doc_ids in groups.items():
        canonical_id = min(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        expected += [
            (
                doc_id,
                canonical_id,
                len(doc_ids),
                doc_id == canonical_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for doc_id in doc_ids
        ]
    return expected


@given(
    st.integers(1, 2**62).flatmap(
        lambda upper_bound: st.tuples(
            st.just(upper_bound), st.lists(st.integers(0, upper_bound - 1))
        )
    )
)
def test_golomb_round_trip_preserves_values(case):
    upper_bound, values = case
    encoded = golomb.encode(np.array(sorted(values), np.int64), upper_bound)
    assert golomb.decode(encoded, len(values), upper_bound).tolist() == sorted(values)


@pytest.mark.parametrize(
    ("documents", "most_bits"), [(64_000, 12), (50_000_000_000, 32)]
)
def test_exchange_compresses_fingerprints_and_sends_at_most_two_copies(
    documents, most_bits
):
    exchange = Exchange.sized_for(documents, 2**-10)
    fingerprints = np.random.default_rng(0).integers(
        0, exchange.owners * exchange.span, 64_000
    )
    assert (
        8 * sum(map(len, exchange.messages(fingerprints, 0)["code"].to_pylist()))
        <= most_bits * 64_000
    )
    assert exchange.messages(np.full(64_000, 7), 0)["count"].to_pylist() == [2]


@pytest.mark.parametrize("false_alarms", [2**-10, 50.0])
def test_groups_match_reference_despite_fingerprint_collisions(spark, false_alarms):
    groups_df = find_exact_duplicate_groups(
        create_documents_df(spark, ROWS).repartition(11), false_alarms
    )
    assert to_multiset(groups_df.collect()) == to_multiset(
        reference_duplicate_groups(ROWS)
    )


def test_flags_all_duplicates_with_few_false_positives_and_tolerates_coalesce(spark):
    texts_df = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "id % 3 = 0 AS copy", "string(IF(copy, 0, id)) AS text"
    )
    flagged_df = flag_duplicate_candidates(texts_df, 2**-10)
    candidate_counts = dict(
        flagged_df.where("suspect").groupBy("copy").count().collect()
    )
    assert candidate_counts[True] == 10_000 and candidate_counts.get(False, 0) < 60
    assert flagged_df.coalesce(1).where("suspect AND copy").count() == 10_000


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs_df = create_documents_df(
        spark,
        [
            (3, "a  b"),
            (5, "a b"),
            (7, "twice"),
            (7, "twice"),
            (8, None),
            (9, ""),
            (None, "lone"),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        [(3, "a  b"), (7, "twice"), (8, None), (None, "lone")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(create_documents_df(spark, [])).collect() == []
