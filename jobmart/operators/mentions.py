"""Extract mentions of known job titles and skills from free text."""

import string
import sys
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import terms
from jobmart.operators.snapshots import latest_aggregates
from jobmart.runtime import collect_bounded, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Matches must fall on token boundaries, so "java" does not match "javascript" and "c" does not match "c++".
_TOKEN_CHARS = frozenset(string.ascii_letters + string.digits + "+#")
_MENTIONS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "doc_id": pa.string(),
        "term": pa.string(),
        "mentions": pa.int64(),
    }
)


def _build_prefix_index(dictionary: DataFrame, limit: int) -> dict[str, list[int]]:
    """Map each term prefix to its term lengths, shortening the prefixes until at most ``limit`` remain.

    Falls back to single-character prefixes even if they exceed ``limit``.
    """
    for prefix_length in (32, 16, 8, 4, 2, 1):
        lengths_by_prefix = dictionary.groupBy(
            F.left("term", F.lit(prefix_length))
        ).agg(F.collect_set(F.length("term")))
        if len(rows := lengths_by_prefix.limit(limit + 1).collect()) <= limit:
            return dict(rows)
    return dict(collect_bounded(lengths_by_prefix, sys.maxunicode))


def _scan(documents: DataFrame, prefix_index: dict[str, list[int]]) -> DataFrame:
    """Count each document's candidate matches: substrings on token boundaries with a term's prefix and length."""
    broadcast_index = documents.sparkSession.sparkContext.broadcast(prefix_index)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not broadcast_index.value:
            return
        automaton = ahocorasick.Automaton()
        for prefix, lengths in broadcast_index.value.items():
            automaton.add_word(prefix, (len(prefix), lengths))
        automaton.make_automaton()

        def iter_candidates(text: str) -> Iterator[str]:
            for prefix_end, (prefix_length, lengths) in automaton.iter(text):
                start = prefix_end + 1 - prefix_length
                if text[start - 1] not in _TOKEN_CHARS:
                    ends = (start + length for length in lengths)
                    yield from (
                        text[start:end]
                        for end in ends
                        if end < len(text) and text[end] not in _TOKEN_CHARS
                    )

        for batch in batches:
            records = []
            for document in batch.to_pylist():
                counts = Counter(iter_candidates(f" {document.pop('text')} "))
                records += (
                    {**document, "term": term, "mentions": count}
                    for term, count in counts.items()
                )
            yield pa.RecordBatch.from_pylist(records, _MENTIONS_SCHEMA)

    return documents.mapInArrow(
        scan_batches, "source string, doc_id string, term string, mentions bigint"
    )


def find_mentions(
    documents: DataFrame, dictionary: DataFrame, max_patterns: int = 2**16
) -> DataFrame:
    """Count occurrences of each lowercase ``term`` in each ``text``, keyed by ``source`` and ``doc_id``.

    Mentions may overlap. An Aho-Corasick automaton scans each text once, without shuffling it. The
    automaton holds at most ``max_patterns`` term prefixes regardless of dictionary size, and a semi
    join with the dictionary removes false positives.
    """
    dictionary = materialize(dictionary.select("term").distinct())
    texts = documents.select("source", "doc_id", F.lower("text").alias("text")).dropna(
        subset="text"
    )
    candidates = _scan(texts, _build_prefix_index(dictionary, max_patterns))
    return candidates.join(dictionary, "term", "left_semi").select(*candidates.columns)


def extract_skill_mentions(
    lake: DataFrame, details: DataFrame, resumes: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Find mentions of the lake's job names in each posting's latest description and in each resume.

    ``listed`` is true if the term also appears in the posting's job names or the resume owner's skills.
    """
    posting_terms = materialize(
        lake.select("id", "job_name")
        .distinct()
        .select("id", F.explode(terms("job_name")).alias("term"))
        .distinct()
    )
    descriptions = details.groupBy("id").agg(
        *latest_aggregates("description", snapshot="fetched_at")
    )
    documents = descriptions.selectExpr(
        "'posting' AS source", "id AS doc_id", "description AS text"
    ).union(resumes.selectExpr("'resume'", "string(resume_id)", "resume_text"))
    profile_terms = resumes.join(profiles, "user_id").select(
        F.lit("resume"), F.col("resume_id").cast("string"), F.explode(terms("skills"))
    )
    listed_terms = posting_terms.selectExpr(
        "'posting' AS source", "id AS doc_id", "term"
    ).union(profile_terms)
    listed_terms = listed_terms.withColumn("listed", F.lit(True))
    return (
        find_mentions(documents, posting_terms)
        .join(listed_terms, ["source", "doc_id", "term"], "left")
        .fillna({"listed": False})
    )
