"""Normalize free-text profile fields to match the jobs, skills and provinces used in postings."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.locations import to_short_name
from jobmart.functions.text import blank_to_null, normalize_term, terms, words
from jobmart.runtime import collect_bounded, materialize, register_pickle_by_value
from jobmart.schemas import TABLE_SCHEMAS

register_pickle_by_value(__name__)

_FREE_TEXT_COLUMNS = ("desired_job", "skills", "region")

# Folds over a user's n-grams (`runs`), sorted by position and then longest first, skipping any that overlap a prior match.
_GREEDY_MATCH_SQL = """
    aggregate(
        runs,
        (0L AS next, CAST(array() AS array<string>) AS known, CAST(array() AS array<string>) AS unknown),
        (read, run) -> IF(run.place < read.next, read, (
            run.place + run.length AS next,
            IF(run.known, array_union(read.known, array(run.term)), read.known) AS known,
            IF(run.known, read.unknown, array_union(read.unknown, array(run.term))) AS unknown)))
"""


def _normalize_nfkc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()],
        pa.string(),
    )


def _normalize_unicode(column: str) -> Column:
    """Apply NFKC normalization, converting full-width letters, ligatures and similar characters to standard forms."""
    return F.arrow_udf(_normalize_nfkc, "string")(column)


def build_term_dictionary(lake: DataFrame) -> DataFrame:
    """Return every distinct normalized ``term`` in the lake's job names."""
    job_names = lake.select("job_name").distinct()
    return job_names.select(
        F.explode(terms(_normalize_unicode("job_name"))).alias("term")
    ).distinct()


def _parse_skills(profiles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``known_skills`` and ``unknown_words`` for each user who has either.

    Generates word n-grams for every term length in the dictionary and looks them up in a single join.
    """
    word_counts = collect_bounded(
        dictionary.select(F.array_size(words("term"))).distinct()
    )
    ngram_lengths = F.lit(sorted({1, *(length for (length,) in word_counts)}))
    ngrams = (
        profiles.select(
            "user_id",
            F.posexplode(terms(_normalize_unicode("skills"))).alias("entry", "text"),
        )
        .withColumn("words", words("text"))
        .selectExpr(
            "user_id", "entry", "words", "explode(sequence(1, size(words))) AS first"
        )
        .withColumn("length", F.explode(ngram_lengths))
        .where("first + length - 1 <= size(words)")
        .selectExpr(
            "user_id",
            "shiftleft(bigint(entry), 32) + first AS place",
            "length",
            "array_join(slice(words, first, length), ' ') AS term",
        )
    )
    return (
        ngrams.join(dictionary.withColumn("known", F.lit(True)), "term", "left")
        .where("known OR length = 1")
        .groupBy("user_id")
        .agg(
            F.expr(
                "sort_array(collect_list((place, -length AS shortness, length, term, known))) AS runs"
            )
        )
        .selectExpr("user_id", f"inline(array({_GREEDY_MATCH_SQL}))")
        .selectExpr(
            "user_id",
            "sort_array(known) AS known_skills",
            "sort_array(unknown) AS unknown_words",
        )
    )


def repairs(profiles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Normalize profiles against a ``term`` dictionary, keeping the raw input in ``typed_*`` columns.

    Each skills entry is parsed left to right by greedy longest match. Matched terms go to ``known_skills``,
    and unmatched words go to ``unknown_words``. For example, "React Native Java" yields "react native" and
    "java", even with "Java" in full-width letters. ``job_known`` is true if the desired job is in the dictionary.
    Province display names are converted to short names, and a blank job or region becomes null.
    """
    dictionary = materialize(dictionary.select("term").distinct())
    empty_array = F.array().cast("array<string>")
    return (
        profiles.withColumnsRenamed(
            {name: f"typed_{name}" for name in _FREE_TEXT_COLUMNS}
        )
        .withColumn(
            "desired_job", normalize_term(_normalize_unicode("typed_desired_job"))
        )
        .join(dictionary, F.col("desired_job") == F.col("term"), "left")
        .withColumn("job_known", F.col("term").isNotNull())
        .drop("term")
        .join(_parse_skills(profiles, dictionary), "user_id", "left")
        .withColumns(
            {
                name: F.coalesce(name, empty_array)
                for name in ("known_skills", "unknown_words")
            }
        )
        .withColumn("region", to_short_name(blank_to_null("typed_region")))
    )


def repairs_to_profiles(repaired: DataFrame) -> DataFrame:
    """Convert the output of ``repairs`` to the ``user_profiles`` schema, keeping only known skills."""
    skills = F.nullif(F.array_join("known_skills", ","), F.lit(""))
    return repaired.withColumn("skills", skills).select(
        *TABLE_SCHEMAS["user_profiles"].names
    )


def get_unresolved_profiles(repaired: DataFrame) -> DataFrame:
    """Return users who still have an unknown job or word after ``repairs``, with their raw input."""
    unknown_job = "IF(job_known, NULL, desired_job) AS unknown_job"
    report = repaired.selectExpr(
        "user_id", "typed_desired_job", unknown_job, "typed_skills", "unknown_words"
    )
    return report.where("unknown_job IS NOT NULL OR size(unknown_words) > 0")
