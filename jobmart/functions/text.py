"""Column expressions for parsing lists, terms, tokens and integers from strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_TOKEN_PATTERN = r"[\p{L}\p{Nd}+#]+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in ``trim`` removes only U+0020."""
    return F.regexp_replace(
        text, rf"^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def split_and_trim(text: Column | str, separator: str) -> Column:
    """Split on a single-character separator and return the trimmed, non-blank parts."""
    boundary_pattern = f"[^{separator}{_WHITESPACE_PATTERN}]"
    return F.regexp_extract_all(
        text, F.lit(f"{boundary_pattern}(?:[^{separator}]*{boundary_pattern})?"), 0
    )


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list into entries as they are stored in the mart.

    Strips ASCII whitespace around commas. Preserves empty entries, duplicates and outer whitespace.
    """
    # ``split`` recompiles its pattern for every row unless the pattern is a single character.
    return F.split(F.regexp_replace(text, r",\s++|\s++,\s*+", ","), ",")


def split_distinct_entries(text: Column | str) -> Column:
    """Return the distinct, non-empty entries of a comma-separated list."""
    return F.array_distinct(F.array_remove(split_list(text), ""))


def entry_count(text: Column | str) -> Column:
    """Count the entries that ``split_list`` would return, without building the array."""
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1
    ).cast("long")


def terms(text: Column | str) -> Column:
    """Split a comma-separated list into normalized terms: trimmed, lowercased, non-blank and distinct."""
    return F.array_distinct(split_and_trim(F.lower(text), ","))


def to_term_set(text: Column | str) -> Column:
    """Return ``terms`` as a sorted, non-null array so that equal sets compare equal."""
    return F.sort_array(terms(F.coalesce(text, F.lit(""))))


def normalize_term(text: Column | str) -> Column:
    """Normalize a single job or skill name for comparison with ``terms``; null if blank."""
    return blank_to_null(F.lower(text))


def words(text: Column | str) -> Column:
    """Split text into words on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_PATTERN}]+"), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize free text into lowercase words. ``+`` and ``#`` count as letters to preserve C++ and C#."""
    return F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), F.lower)


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null for other input or on overflow."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
