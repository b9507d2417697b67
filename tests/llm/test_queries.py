"""Tests for the predefined corpus queries against the sample tables."""

import base64
import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobmart.llm import queries
from jobmart.llm.sql import get_query_sql
from jobmart.llm.storage import get_tokenizer_path
from tests.llm.corpus import WORD_BPE
from tests.support import data_dir, rows

DATA_DIR = data_dir("sf0.01")


def select(sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{DATA_DIR}/{name}.parquet'"
            )
        return sorted(connection.execute(sql).fetchall(), key=repr)


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "exact_copies",
        "near_duplicate_components",
        "repeated_passages",
    ],
)
def test_query_matches_reference_sql(spark, name):
    assert rows(getattr(queries, name)(spark, DATA_DIR)) == select(get_query_sql(name))


def test_token_ids_are_stored_contiguously_in_doc_id_order(spark):
    reference_tokenizer = Tokenizer.from_file(WORD_BPE)
    offset = 0
    expected = []
    for doc in (
        pq.read_table(f"{DATA_DIR}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array(
            [*reference_tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(rows(queries.stored_token_ids(spark, DATA_DIR))) == expected


def test_archives_first_payload_as_response_and_duplicates_as_revisits(spark):
    first_id_by_payload, expected = {}, []
    for page in (
        pq.read_table(f"{DATA_DIR}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        record_fields = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected.append(
            (page["page_id"], len(payload), digest.decode(), *record_fields)
        )
    assert sorted(rows(queries.archived_pages(spark, DATA_DIR))) == expected


def test_bpe_round_trip_matches_reference_tokenizer(spark):
    reference_tokenizer = Tokenizer.from_file(WORD_BPE)
    expected = []
    for doc_id, text in select("SELECT doc_id, text FROM documents"):
        token_ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            reference_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(queries.bpe_round_trip(spark, DATA_DIR)) == sorted(expected, key=repr)


def test_unigram_counts_approximate_sentencepiece_counts(spark):
    reference_tokenizer = SentencePieceProcessor(
        get_tokenizer_path(queries.UNIGRAM_VOCABULARY)
    )
    expected = {
        doc_id: len(reference_tokenizer.encode(text))
        for doc_id, text in select("SELECT doc_id, text FROM documents")
    }
    actual = dict(
        rows(queries.unigram_token_counts(spark, DATA_DIR), "doc_id", "n_tokens")
    )
    assert actual.keys() == expected.keys() and sum(actual.values()) == pytest.approx(
        sum(expected.values()), rel=0.03
    )


def test_classifier_is_accurate_on_held_out_documents(spark):
    labels = dict(select("SELECT doc_id, quality FROM labels"))
    scores = queries.quality_scores(spark, DATA_DIR).where("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark):
    labels = dict(select("SELECT doc_id, quality FROM labels"))
    results = (
        queries.quality_verdicts(spark, DATA_DIR).where("NOT base_failed").collect()
    )
    assert np.mean([row.kept for row in results if labels.get(row.doc_id) == 1]) >= 0.99
    assert np.mean([row.kept for row in results if labels.get(row.doc_id) == 0]) <= 0.1


def test_detects_licenses_only_in_documents_that_declare_one(spark):
    expected_ids = select(
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)licen[sc]e|rights reserved')"
    )
    assert (
        rows(
            queries.license_findings(spark, DATA_DIR).where("license IS NOT NULL"),
            "doc_id",
        )
        == expected_ids
        != []
    )
