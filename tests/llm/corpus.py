"""Small test corpora and pure-Python reference implementations of the operators.

All texts are synthetic.
"""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobmart.llm.storage import get_tokenizer_path

WORD_BPE = get_tokenizer_path("word_bpe_49k.json")
BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's 12:30 — DON'T  stop; we'll see.\r\n",
    "ÉCOLE école İstanbul ΟΔΟΣ ǅ straße ½ ²",
    "한국어 텍스트와 日本語 😀👍🏽   \x85 \x1c",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w>",
    "nul\x00byte \x01 bell\x07\x01 del\x7f ▁mark",
    "a" * 5000 + " " + "ab" * 3000 + "!" * 2500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "copy",
    "block",
    "words",
    "row",
    "carried",
    "others",
    "signature",
    "kept",
    "a.b",
)

_COMMON_WORDS = (
    ["the"] * 5
    + ["of", "and", "to"] * 3
    + ["a", "in"] * 2
    + ["is", "that", "it", "for", "was", "on", "with"]
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words mixed with English stop words. Different seeds share no passage."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices("etaoinshrdlucm", k=rng.randint(3, 8)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, num_words - start)))
        for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows, id_col: str = "doc_id") -> DataFrame:
    """Create a three-partition DataFrame of ``(id, text)`` rows, with extra columns to test name collisions."""
    rows = list(rows)
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    extra_columns = {
        name: pa.array([None if i % 2 else name for i in range(len(rows))], pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def with_edge_case_rows(texts) -> list[tuple[int | None, str | None]]:
    """Enumerate ``texts`` and the edge-case texts, then add a duplicate row, an ID with two texts and a null ID."""
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (900, "same row"),
        (900, "same row"),
        (900, "other"),
        (None, "no id"),
    ]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(repr(tuple(row)) for row in rows)


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def get_covered_positions(words: list[str], n: int, predicate) -> set[int]:
    """Return the word positions covered by the n-grams that satisfy ``predicate``."""
    return {
        start + offset
        for start, ngram in enumerate(runs(words, n))
        if predicate(ngram)
        for offset in range(n)
    }


def expand_spans(spans) -> list[int]:
    """Expand half-open ``(start, end)`` spans into individual positions."""
    return [position for span in spans for position in range(*span)]


def reference_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int = 80
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle count and connected component, using all-pairs Jaccard similarity."""
    words_by_id = {doc_id: split(ascii_lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(runs(words, min(shingle_size, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in texts}
