"""Detect licenses by the Dice coefficient of word bigrams, using only built-in Spark SQL functions.

A license can be an entire file or a single sentence, so each text is compared in full and by
paragraph, line and sentence. Wherever a template's first two words occur, a window of that template's
length is also compared. Two exact bounds prune most comparisons. For a Dice threshold t:

- Size filter: the smaller bigram set must be at least t / (2 - t) times the size of the larger one.
- Prefix filter: a match can therefore miss at most a fraction 1 - t / (2 - t) of a template's bigrams,
  so it must overlap any larger subset of them. A few *anchor* words are taken from such a subset, and
  texts that contain none of them are skipped before being split into passages.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.columns import let, named, evaluate_once, text_or_empty
from jobmart.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate

# Templates are embedded in the query plan as a literal, so their total size is capped.
MAX_TEMPLATE_BYTES = 2**22

_WORD_PATTERN = "[a-z0-9]+"
_PASSAGE_BREAK_PATTERNS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=[.!?])\s+")
_TEMPLATES_DDL = """array<struct<license: string, category: string, yields: boolean, key_phrase: string,
                                 opening: string, length: int, size: int, bigrams: array<string>>>"""
_MATCHES_DDL = "array<struct<dice: double, size: int, license: string, category: string, yields: boolean>>"


def tokenize_template(text: str) -> list[str]:
    """Split a text into words, applying the same normalization as ``scan_licenses``."""
    return re.findall(_WORD_PATTERN, text.lower().replace("licenc", "licens"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        F.lit(_WORD_PATTERN),
        0,
    )


def _distinct_bigrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )
    return F.array_distinct(F.array_compact(bigrams))


def _select_anchor_words(template: LicenseTemplate, percent: int) -> set[str]:
    """Return words such that every match contains at least one. Prefer long words, which are rare in other text."""
    if key_phrase_words := tokenize_template(template.key_phrase):
        return {max(key_phrase_words, key=lambda word: (word != "the", len(word)))}
    bigrams = set(pairwise(tokenize_template(template.text)))
    max_missing = len(bigrams) * (200 - 2 * percent) // (200 - percent)
    candidate_words = sorted(
        (max(bigram, key=len) for bigram in bigrams),
        key=lambda word: (-len(word), word),
    )
    return set(candidate_words[: max_missing + 1])


def _template_to_dict(template: LicenseTemplate) -> dict:
    words = tokenize_template(template.text)
    bigrams = sorted(set(map(" ".join, pairwise(words))))
    return {
        "license": template.license,
        "category": template.category,
        "yields": template.yields,
        "key_phrase": " ".join(["", *tokenize_template(template.key_phrase), ""]),
        "opening": " ".join(words[:2]),
        "length": len(words),
        "size": len(bigrams),
        "bigrams": bigrams,
    }


def _join_and_pad_words(words: Column) -> Column:
    return F.concat_ws(" ", F.lit(""), words, F.lit(""))


def _find_best_template(words: Column, templates: Column, percent: int) -> Column:
    """Return the best template match for a passage, or null if none meets the threshold.

    Ties are broken by the larger bigram count, then by the greater license ID.
    """

    def find_top_match(passage: Column) -> Column:
        size = F.size(passage["bigrams"]).cast("long")

        def is_candidate(template: Column) -> Column:
            smaller = F.least(size, template["size"])
            larger = F.greatest(size, template["size"])
            return ((200 - percent) * smaller >= percent * larger) & passage[
                "spaced"
            ].contains(template["key_phrase"])

        def score_template(template: Column) -> Column:
            dice = (
                2
                * F.size(F.array_intersect(passage["bigrams"], template["bigrams"]))
                / (size + template["size"])
            )
            fields = (
                template[name].alias(name)
                for name in ("size", "license", "category", "yields")
            )
            return F.struct(dice.alias("dice"), *fields)

        return F.array_max(
            F.transform(F.filter(templates, is_candidate), score_template)
        )

    top_match = let(
        F.struct(
            _distinct_bigrams(words).alias("bigrams"),
            _join_and_pad_words(words).alias("spaced"),
        ),
        find_top_match,
    )
    return let(top_match, lambda match: F.when(match["dice"] >= percent / 100, match))


def _find_window_matches(
    words: Column, templates: Column, leading_bigrams: list[str], percent: int
) -> Column:
    """Return the best match at each position where a template's leading bigram occurs.

    Each template is compared with a window of its own length.
    """

    def get_bigram_at(position: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, position, 2))

    def find_best_match_at(position: Column) -> Column:
        candidates = let(
            get_bigram_at(position),
            lambda bigram: F.filter(templates, lambda t: t["opening"] == bigram),
        )
        return F.array_max(
            F.transform(
                candidates,
                lambda t: let(
                    F.slice(words, position, t["length"]),
                    lambda window: _find_best_template(window, F.array(t), percent),
                ),
            )
        )

    start_positions = F.filter(
        F.sequence(F.lit(1), F.size(words)),
        lambda position: get_bigram_at(position).isin(leading_bigrams),
    )
    return F.transform(start_positions, find_best_match_at)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID and the ``licenses`` detected in its text, without a shuffle.

    A passage matches its most similar template if the Dice coefficient is at least ``percent`` %. Texts
    are normalized to lowercase ASCII words and numbers, and "licence" is replaced with "license".
    ``license`` and ``dice`` come from the best match, and ``category`` is the most restrictive across
    all matches. If nothing matches, these three are null and ``licenses`` is empty. "All rights reserved"
    is reported only when no license grant is found.

    Null and empty texts match nothing, and long texts are not truncated. Rows are processed independently:
    duplicates and null IDs are preserved, and empty input gives empty output. Other columns are ignored.
    """
    if (
        not 0 < percent <= 100
        or sum(len(template.text.encode()) for template in templates)
        > MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"percent must be from 1 to 100, and the templates at most {MAX_TEMPLATE_BYTES} bytes"
        )
    if unknown_categories := {template.category for template in templates} - set(
        CATEGORIES
    ):
        raise ValueError(f"Unknown categories: {sorted(unknown_categories)}")
    valid_templates = [
        template for template in templates if len(tokenize_template(template.text)) > 1
    ]
    anchor_words = sorted(
        set().union(
            *(_select_anchor_words(template, percent) for template in valid_templates)
        )
    )
    template_records = [_template_to_dict(template) for template in valid_templates]
    templates_literal = F.from_json(F.lit(json.dumps(template_records)), _TEMPLATES_DDL)
    text = F.col("text")

    def has_anchor_word(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(anchor_words))

    def find_matches(words: Column, candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            return let(
                _words(passage),
                lambda tokens: F.when(
                    has_anchor_word(tokens),
                    _find_best_template(tokens, candidates, percent),
                ),
            )

        passages = F.array_distinct(
            F.concat(
                F.array(text),
                *(F.split(text, pattern) for pattern in _PASSAGE_BREAK_PATTERNS),
            )
        )
        window_matches = _find_window_matches(
            words,
            candidates,
            sorted({record["opening"] for record in template_records}),
            percent,
        )
        return F.array_compact(
            F.concat(F.transform(passages, match_passage), window_matches)
        )

    def scan_document(words: Column) -> Column:
        candidates = let(
            _join_and_pad_words(words),
            lambda padded: F.filter(
                templates_literal, lambda t: padded.contains(t["key_phrase"])
            ),
        )
        matches = let(
            candidates, lambda bound_candidates: find_matches(words, bound_candidates)
        )
        return F.when(has_anchor_word(words), matches).otherwise(
            F.array().cast(_MATCHES_DDL)
        )

    non_fallback_matches = F.filter("found", lambda match: ~match["yields"])
    scanned_df = (
        docs.select(named(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .withColumn("found", evaluate_once(let(_words(text), scan_document)))
        .withColumn(
            "matches",
            F.when(F.size(non_fallback_matches) > 0, non_fallback_matches).otherwise(
                F.col("found")
            ),
        )
    )
    max_category_rank = F.array_max(
        F.transform(
            "matches.category",
            lambda category: F.array_position(F.lit(list(CATEGORIES)), category),
        )
    )
    return scanned_df.select(
        F.col("id").alias(id_col),
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.array_max("matches")["license"].alias("license"),
        F.array_max("matches")["dice"].alias("dice"),
        F.when(
            F.size("matches") > 0,
            F.get(F.lit(list(CATEGORIES)), max_category_rank.cast("int") - 1),
        ).alias("category"),
    )
