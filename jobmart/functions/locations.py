"""Parse locations such as ``경기 > 성남시 > 분당구`` into levels, provinces and display names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import split_and_trim

# Maps the short name of each Korean province and metropolitan city to its display name.
PROVINCES = {
    "서울": "서울시",
    "부산": "부산",
    "대구": "대구",
    "인천": "인천",
    "광주": "광주",
    "대전": "대전",
    "울산": "울산",
    "세종": "세종시",
    "경기": "경기도",
    "강원": "강원도",
    "충북": "충청북도",
    "충남": "충청남도",
    "전북": "전라북도",
    "전남": "전라남도",
    "경북": "경상북도",
    "경남": "경상남도",
    "제주": "제주특별자치도",
}


def decode_separators(location: Column | str) -> Column:
    """Replace the API's ``&gt;`` with ``>``. Other HTML entities are part of the name and are preserved."""
    return F.replace(location, F.lit("&gt;"), F.lit(">"))


def levels(location: Column | str) -> Column:
    """Split a location into its trimmed, non-blank levels, broadest first."""
    return split_and_trim(decode_separators(location), ">")


def province(location: Column | str) -> Column:
    """Return the first level of a location as written, or null if it has none."""
    return F.get(levels(location), 0)


def extract_provinces(locations: Column | str) -> Column:
    """Return the distinct provinces in a comma-separated list of locations."""
    return F.array_distinct(
        F.array_compact(F.transform(F.split(locations, ","), province))
    )


def to_display_name(name: Column, names: Mapping[str, str] = PROVINCES) -> Column:
    """Map a province to its display name. Names without an exact match are returned unchanged."""
    lookup = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    return F.coalesce(F.try_element_at(lookup, name), name)


def to_short_name(name: Column, names: Mapping[str, str] = PROVINCES) -> Column:
    """Map a display name back to its short name; the inverse of ``to_display_name``."""
    return to_display_name(
        name, {display_name: short_name for short_name, display_name in names.items()}
    )


def clean_location(
    location: Column | str, names: Mapping[str, str] = PROVINCES
) -> Column:
    """Format a location for display: ``서울 &gt; 강남구`` becomes ``서울시 강남구``.

    An empty string becomes null. A string with no levels is returned with its separators decoded.
    """
    parts = levels(location)
    formatted = F.concat_ws(
        " ",
        to_display_name(F.get(parts, 0), names),
        F.slice(parts, 2, F.array_size(parts)),
    )
    return F.coalesce(
        *(
            F.nullif(text, F.lit(""))
            for text in (formatted, decode_separators(location))
        )
    )
