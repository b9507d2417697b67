"""Quality rules based on distribution divergence, using only Spark SQL functions and no shuffle.

Prose in each language has a typical distribution of character classes and common words. A document
is kept if both of its histograms are close to the same reference language in Jensen-Shannon
distance. A histogram is checked only if the text is long enough for it to be reliable.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.columns import (
    WORD_PATTERN,
    let,
    named,
    evaluate_once,
    text_or_empty,
    array_sum,
)
from jobmart.operators.ranking import top_k
from jobmart.runtime import collect_bounded

# References are embedded in the query plan as literals, so their number is capped.
MAX_LANGUAGES = 256
CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "other")


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of the ``CHARACTER_CLASSES`` and of the most common words in a language."""

    language: str
    classes: Sequence[float]
    words: Mapping[str, float]


def _build_reference(
    language: str, class_freqs: Sequence[float], words_per_thousand: str
) -> LanguageReference:
    entries = words_per_thousand.split()
    return LanguageReference(
        language,
        class_freqs,
        {w: int(n) / 1000 for w, n in zip(entries[::2], entries[1::2])},
    )


# Rounded figures for typical prose: character class frequencies, and common word counts per thousand words.
LANGUAGE_REFERENCES = (
    _build_reference(
        "en",
        (0.76, 0.03, 0.005, 0.165, 0.035, 0.005),
        "the 55 of 30 and 27 to 24 a 20 in 18 is 10 that 10 it 8 for 8 was 7 on 7 with 7 as 6 be 6",
    ),
    _build_reference(
        "fr",
        (0.765, 0.02, 0.005, 0.16, 0.045, 0.005),
        "de 50 la 28 le 21 et 20 les 17 des 16 en 14 un 11 du 11 une 9 que 9 est 8 pour 7 qui 7 dans 7",
    ),
    _build_reference(
        "de",
        (0.77, 0.05, 0.005, 0.14, 0.03, 0.005),
        "der 33 die 32 und 26 in 17 den 11 von 10 zu 9 das 8 mit 8 sich 8 des 7 auf 7 für 7 ist 7 im 7",
    ),
    _build_reference(
        "es",
        (0.77, 0.025, 0.005, 0.165, 0.03, 0.005),
        "de 65 la 38 que 30 el 28 en 27 y 26 a 20 los 16 se 12 del 11 las 10 un 10 por 9 con 8 no 7",
    ),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` % of them in
    repeated trigrams. The character class histogram is checked for texts of at least ``min_characters``,
    and the word histogram for texts of at least ``min_histogram_words``. To allow for sampling noise in
    short texts, ``word_noise`` divided by the word count is added to the square of ``max_word_distance``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 200
    max_class_distance: float = 0.25
    min_histogram_words: int = 100
    max_word_distance: float = 0.25
    word_noise: float = 4.0
    references: Sequence[LanguageReference] = LANGUAGE_REFERENCES


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays that each sum to one."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = array_sum(
        F.zip_with(
            distribution, reference, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
        )
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _count_character_classes(
    text: Column, other_chars: Column, word_chars: Column
) -> Column:
    """Count characters per class. ``other_chars`` is the text without a to z and whitespace, so it is cheap to scan."""
    letter_count = (
        word_chars
        - F.length(other_chars)
        + _count_matching_chars(other_chars, r"[\p{L}\p{M}&&[^\p{Lu}]]+")
    )
    class_counts = [
        letter_count,
        _count_matching_chars(other_chars, r"\p{Lu}+"),
        _count_matching_chars(other_chars, r"\p{N}+"),
        F.length(text) - word_chars,
    ]
    known_counts = F.array(
        *class_counts,
        _count_matching_chars(other_chars, "[.,;:!?'\"()\\-‘’“”«»¿¡–—…]+"),
    )
    return let(
        known_counts,
        lambda counts: F.array_append(
            counts, F.length(text) - array_sum(counts).cast("int")
        ),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words that belong to a repeated trigram. Sorting makes identical trigrams adjacent."""
    n_trigrams = F.size(words) - 2
    shifted_words = (
        F.slice(words, offset, n_trigrams).alias(name)
        for offset, name in enumerate("abc", 1)
    )
    sorted_trigrams = F.sort_array(
        F.arrays_zip(*shifted_words, F.sequence(F.lit(1), n_trigrams).alias("at"))
    )

    def count_covered_words(trigrams: Column) -> Column:
        def matches_previous(index: Column) -> Column:
            previous = F.get(trigrams, index - 1)
            current = F.get(trigrams, index)
            return (
                (previous["c"] == current["c"])
                & (previous["b"] == current["b"])
                & (previous["a"] == current["a"])
            )

        def get_word_positions(index: Column) -> Column:
            return F.array(
                *(
                    F.get(trigrams, index - lag)["at"] + step
                    for lag in (0, 1)
                    for step in (0, 1, 2)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), n_trigrams - 1), matches_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return F.when(n_trigrams > 1, let(sorted_trigrams, count_covered_words)).otherwise(
        0
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _detect_language(rules: QualityRules) -> Column:
    """Find the best-matching language from the ``classes``, ``common`` and ``n_words`` columns.

    Languages whose thresholds the text meets are preferred, then the one with the smallest word distance.
    """
    n_words = F.col("n_words")
    word_threshold = F.sqrt(
        rules.max_word_distance**2 + rules.word_noise / F.greatest(n_words, F.lit(1))
    )

    def check_thresholds(distances: Column) -> Column:
        has_unusual_chars = (distances["classes"] > rules.max_class_distance) & (
            F.length("text") >= rules.min_characters
        )
        has_unusual_words = (n_words >= rules.min_histogram_words) & (
            distances["words"] > word_threshold
        )
        return F.struct(
            has_unusual_words.alias("odd_words"),
            has_unusual_chars.alias("odd_characters"),
            distances.alias("to"),
        )

    return F.array_min(
        F.transform(_compute_language_distances(rules.references), check_thresholds)
    )


def _compute_language_distances(references: Sequence[LanguageReference]) -> Column:
    """Compute the word and character class distances to each reference language."""
    class_freqs = F.transform(
        "classes", lambda count: count / F.greatest(F.length("text"), F.lit(1))
    )

    def compute_distances(reference: LanguageReference) -> Column:
        def compute_word_freq(word: Column) -> Column:
            return (
                F.size("common") - F.size(F.array_remove("common", word))
            ) / F.greatest("n_words", F.lit(1))

        word_freqs = F.transform(F.lit(list(reference.words)), compute_word_freq)
        observed = let(
            word_freqs,
            lambda freqs: F.array_append(
                freqs, F.greatest(1 - array_sum(freqs), F.lit(0.0))
            ),
        )
        expected = [
            *map(float, reference.words.values()),
            1.0 - sum(reference.words.values()),
        ]
        return F.struct(
            jensen_shannon_distance(observed, F.lit(expected)).alias("words"),
            jensen_shannon_distance(
                class_freqs, F.lit([*map(float, reference.classes)])
            ).alias("classes"),
            F.lit(reference.language).alias("language"),
        )

    return F.array(*map(compute_distances, references))


def _add_text_stats(rows: DataFrame) -> DataFrame:
    """Add the ``words``, ``word_chars``, ``rest`` and ``classes`` columns, derived from ``text``."""
    return (
        rows.withColumn(
            "words", evaluate_once(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        )
        .withColumn(
            "rest", evaluate_once(F.regexp_replace("text", r"[a-z \t-\r]+", ""))
        )
        .withColumn(
            "word_chars", evaluate_once(F.length(F.concat_ws("", "words")).cast("long"))
        )
        .withColumn(
            "classes",
            evaluate_once(
                _count_character_classes(
                    F.col("text"), F.col("rest"), F.col("word_chars")
                )
            ),
        )
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules, text_col: str
) -> DataFrame:
    if not rules.references:
        raise ValueError("At least one language reference is needed")
    common_words = sorted(
        {word for reference in rules.references for word in reference.words}
    )
    n_words = F.col("n_words")
    rejection_reason = (
        F.when(n_words < rules.min_words, "too_short")
        .when(
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words,
            "repetitive",
        )
        .when(F.col("nearest.odd_characters"), "unusual_characters")
        .when(F.col("nearest.odd_words"), "unusual_words")
    )
    return (
        _add_text_stats(
            docs.select(
                passthrough.alias("carried"), text_or_empty(text_col).alias("text")
            )
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn(
            "n_repeat_words",
            evaluate_once(_count_repeated_trigram_words(F.col("words")).cast("long")),
        )
        .withColumn(
            "common",
            evaluate_once(F.filter("words", lambda word: word.isin(common_words))),
        )
        .withColumn("nearest", evaluate_once(_detect_language(rules)))
        .withColumns(
            {
                "n_symbols": _count_matching_chars(F.col("rest"), "[#*$%&|<>]+").cast(
                    "long"
                ),
                "n_dup_lines": _count_repeated_lines(F.col("text")).cast("long"),
                "language": F.when(
                    (F.size("common") > 0) & ~F.col("nearest.odd_words"),
                    F.col("nearest.to.language"),
                ),
                "class_distance": F.col("nearest.to.classes"),
                "word_distance": F.col("nearest.to.words"),
            }
        )
        .withColumn("rejected_for", rejection_reason)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, counts, distances, ``kept`` flag and rejection reason (``rejected_for``).

    Words are split on ASCII whitespace and compared without normalization. Both distances are to the
    best-matching reference. ``language`` names that reference, or is null if the text's words match none.
    Prose in other languages is rejected for unusual words, so add references from ``fit_language_references``.

    Null texts are treated as empty and rejected as too short, and long texts are not truncated. Rows are
    evaluated independently: duplicates and null ids are preserved, and empty input gives empty output.
    Other columns are ignored.
    """
    return _apply_quality_rules(docs, named(id_col), rules, text_col).select(
        F.col("carried").alias(id_col),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        F.expr(
            "coalesce(rejected_for IN ('too_short', 'repetitive'), false) AS base_failed"
        ),
        F.expr("rejected_for IS NULL AS kept"),
        *("rejected_for", "language", "class_distance", "word_distance"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all input columns."""
    return (
        _apply_quality_rules(docs, F.struct("*"), rules, text_col)
        .where("rejected_for IS NULL")
        .select("carried.*")
    )


def fit_language_references(
    trusted_docs: DataFrame,
    max_words: int = 30,
    language_col: str = "lang",
    text_col: str = "text",
) -> list[LanguageReference]:
    """Fit one reference per language by aggregating over all of its trusted documents.

    Texts with a null language or no words are skipped, and a language with only such texts gets no reference.
    """
    texts = trusted_docs.select(
        named(language_col).cast("string").alias("language"),
        text_or_empty(text_col).alias("text"),
    )
    text_stats = _add_text_stats(texts.dropna()).where("size(words) > 0")
    class_totals = (
        F.sum(F.col("classes")[index]) for index in range(len(CHARACTER_CLASSES))
    )
    totals = collect_bounded(
        text_stats.groupBy("language").agg(F.sum(F.size("words")), *class_totals),
        MAX_LANGUAGES,
    )
    word_counts = (
        text_stats.selectExpr("language", "explode(words) AS word")
        .groupBy("language", "word")
        .count()
    )
    top_words = collect_bounded(
        top_k(word_counts, ["language"], [F.desc("count"), "word"], max_words),
        MAX_LANGUAGES * max_words,
    )
    return [
        LanguageReference(
            language,
            tuple(count / sum(class_counts) for count in class_counts),
            {
                word: count / n_words
                for word_language, word, count, _ in sorted(top_words)
                if word_language == language
            },
        )
        for language, n_words, *class_counts in sorted(totals)
    ]
