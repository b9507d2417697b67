"""Column expressions for parsing the job API's JSON responses.

Responses are parsed one nesting level at a time, each as a string, so that a value of an unexpected
type affects neither its sibling fields nor the check that the body is valid JSON.

When parsed as a string, a JSON string containing ``{"a":1}`` is indistinguishable from that object.
If any string starts with a brace, the JSON is therefore parsed again with a letter inserted before
each such brace. Any value that still starts with a brace is a real object.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import as_column, parse_integer
from jobmart.schemas import POSTING_SCHEMA, POSTING_FIELDS, build_nested_string_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SURROGATE_PAIR_PATTERN = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"


def parse_body(body: Column | str) -> Column:
    """Parse a response body into the struct expected by ``is_json_object`` and ``extract_jobs_object``.

    Spark's parser stops after the first complete value and ignores trailing content. The body is
    therefore parsed as the only element of an array inside a wrapper object, which is well formed
    only if the body is exactly one value.
    """
    wrapped = F.concat(F.lit('{"values":['), body, F.lit('],"complete":true}'))
    schema = "values array<struct<jobs: string>>, complete boolean, corrupt string"
    return F.from_json(
        wrapped,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )


def is_json_object(parsed: Column) -> Column:
    """Check whether a parsed body is exactly one complete JSON object. Never returns null."""
    values = parsed["values"]
    is_well_formed = parsed["corrupt"].isNull() & parsed["complete"]
    is_single_object = (F.array_size(values) == 1) & F.get(values, 0).isNotNull()
    return F.coalesce(is_well_formed & is_single_object, F.lit(False))


def _has_object_like_strings(json_text: Column) -> Column:
    return json_text.contains('"{') | json_text.contains('"\\u007')


def _mask_object_like_strings(json_text: Column) -> Column:
    return F.regexp_replace(json_text, r'"(?=\{|\\u007[bB])', '"s')


def extract_jobs_object(parsed: Column, body: Column) -> Column:
    """Return the body's ``jobs`` field as a JSON string, or null unless it is a non-empty object."""
    jobs = F.get(parsed["values"], 0)["jobs"]
    masked_jobs = F.when(
        _has_object_like_strings(body),
        F.from_json(_mask_object_like_strings(body), "jobs string")["jobs"],
    ).otherwise(jobs)
    return F.when(is_json_object(parsed) & masked_jobs.startswith('{"'), jobs)


def extract_reported_total(jobs: Column | str) -> Column:
    """Return the ``total`` of a ``jobs`` object, quoted or unquoted; null if missing or not an integer."""
    return parse_integer(F.from_json(jobs, "total string")["total"])


def _parse_job_elements(jobs: Column) -> Column:
    return F.from_json(jobs, "job array<string>")["job"]


def extract_posting_texts(jobs: Column | str) -> Column:
    """Return each element of a ``jobs`` object's ``job`` array as a JSON string; null if there is no array.

    Non-object elements cannot be postings and become null.
    """
    jobs = as_column(jobs)

    def keep_if_object(text: Column, masked_text: Column) -> Column:
        return F.when(masked_text.startswith("{"), text)

    with_masking = F.zip_with(
        _parse_job_elements(jobs),
        _parse_job_elements(_mask_object_like_strings(jobs)),
        keep_if_object,
    )
    without_masking = F.transform(
        _parse_job_elements(jobs), lambda text: keep_if_object(text, text)
    )
    return F.when(_has_object_like_strings(jobs), with_masking).otherwise(
        without_masking
    )


def count_postings(jobs: Column | str) -> Column:
    """Return the length of a ``jobs`` object's ``job`` array, or 0 if there is no array."""
    return F.coalesce(
        F.array_size(_parse_job_elements(as_column(jobs))), F.lit(0)
    ).cast("long")


def extract_posting_array(jobs: Column | str) -> Column:
    """Return the ``job`` array as compact JSON with all fields preserved, or ``[]`` if there is no array.

    Non-object elements are written as null so that the array can be read with an explicit schema.
    """
    return F.concat(
        F.lit("["),
        F.coalesce(F.array_join(extract_posting_texts(jobs), ",", "null"), F.lit("")),
        F.lit("]"),
    )


def unescape_astral(json_text: Column | str) -> Column:
    """Decode surrogate pairs (e.g. emoji), which Spark's JSON generator writes as two ``\\u`` escapes."""

    def decode_surrogate_pair(segment: Column) -> Column:
        character = F.decode(F.unhex(F.translate(segment, "\\u", "")), "UTF-16BE")
        return F.when(
            segment.rlike(f"^{_SURROGATE_PAIR_PATTERN}"), character
        ).otherwise(segment)

    json_text = as_column(json_text)
    segments = F.regexp_extract_all(
        json_text, F.lit(rf"{_SURROGATE_PAIR_PATTERN}|\\.|[^\\]+"), 0
    )
    unescaped = F.array_join(F.transform(segments, decode_surrogate_pair), "")
    return F.when(json_text.contains("\\uD"), unescaped).otherwise(json_text)


def parse_posting(posting_text: Column | str, *columns: str) -> Column:
    """Parse a posting into a struct. If lake ``columns`` are given, parse only their source fields."""
    paths = [POSTING_FIELDS[name][1] for name in columns]
    return F.from_json(
        posting_text, build_nested_string_schema(paths) if paths else POSTING_SCHEMA
    )


def get_source_field(posting: Column | str, column: str) -> Column:
    """Return the raw leaf field of a posting struct that a lake column is derived from."""
    value = as_column(posting)
    for key in POSTING_FIELDS[column][1].split("."):
        value = value[key]
    return value
