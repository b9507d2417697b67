"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmart.functions import locations, payloads, salary, text, times
from jobmart.functions.times import Snapshot
from jobmart.runtime import create_local_df
from jobmart.schemas import STRING, make_struct


def evaluate_column_function(spark, column_fn, inputs) -> dict:
    df = create_local_df(
        spark, [(value,) for value in inputs], make_struct(value=STRING)
    )
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def assert_function_outputs(spark, column_fn, expected: dict) -> None:
    assert evaluate_column_function(spark, column_fn, expected) == expected


def test_split_list_preserves_empty_entries_duplicates_and_outer_whitespace(spark):
    cases = {
        " a , b ": [" a", "b "],
        "a,,a,": ["a", "", "a", ""],
        "a,　b": ["a", "　b"],
        "": [""],
        None: None,
    }
    assert_function_outputs(spark, text.split_list, cases)
    assert_function_outputs(
        spark,
        text.entry_count,
        {key: entries and len(entries) for key, entries in cases.items()},
    )


def test_terms_are_trimmed_lowercased_and_deduplicated(spark):
    cases = {
        "　Java\t, ,JAVA,React Native ,C": ["java", "react native", "c"],
        " , ": [],
        None: None,
    }
    assert_function_outputs(spark, text.terms, cases)


def test_tokens_preserve_plus_and_hash(spark):
    assert_function_outputs(
        spark,
        text.tokens,
        {"<b>C++/C#</b> 3년_차": ["b", "c++", "c#", "b", "3년", "차"], "": []},
    )


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    cases = {
        " +12 ": 12,
        "-0": 0,
        "1,204": None,
        "12.0": None,
        "": None,
        "１２": None,
        "2147483648": None,
    }
    assert_function_outputs(
        spark, lambda value: text.parse_integer(value, "int"), cases
    )


def test_clean_location(spark):
    assert_function_outputs(
        spark,
        locations.clean_location,
        {
            "서울 &gt; 강남구": "서울시 강남구",
            "경기 > 성남시 > 분당구": "경기도 성남시 분당구",
            "서울전체": "서울전체",
            "부산 > 서울": "부산 서울",
            "> 서울 >> 중구 >": "서울시 중구",
            "　서울\t> 중구": "서울시 중구",
            "R&amp;D": "R&amp;D",
            "&gt;": ">",
            " ": " ",
            "": None,
            None: None,
        },
    )


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["제주", "시", ">", "&gt;", " ", "　", "\n"])).map(
            "".join
        ),
        min_size=40,
    )
)
def test_clean_location_preserves_all_levels_in_order(spark, inputs):
    outputs = evaluate_column_function(
        spark, lambda value: locations.clean_location(value, {"제주": "제주"}), inputs
    )
    for location, cleaned in outputs.items():
        if words := location.replace("&gt;", " ").replace(">", " ").split():
            assert cleaned.split() == words and cleaned == cleaned.strip()


def test_timestamp_strings_convert_to_dates_in_given_time_zone(spark):
    valid = [
        "2025-03-11T08:30:00+0900",
        "2025-03-11T08:30:00+09:00",
        "2025-03-10T23:30:00Z",
    ]
    invalid = [
        "2025-03-11T08:30:00",
        "2025-03-11",
        "2025-02-30T00:00:00Z",
        "2025-03-10T24:00:00Z",
        "soon",
        None,
    ]
    assert_function_outputs(
        spark,
        times.day_of_text,
        dict.fromkeys(valid, date(2025, 3, 11)) | dict.fromkeys(invalid),
    )
    assert_function_outputs(
        spark,
        lambda value: times.day_of_text(value, "UTC"),
        dict.fromkeys(valid, date(2025, 3, 10)),
    )


def test_epoch_seconds_format_as_utc_even_in_session_dst_gap(spark):
    cases = {
        "1741649400": "2025-03-10T23:30:00Z",
        "1741487400": "2025-03-09T02:30:00Z",
        "9" * 18: None,
        "x": None,
    }
    assert_function_outputs(spark, times.epoch_to_text, cases)


def test_late_run_stamp_rolls_over_to_next_seoul_day(spark):
    def parse_keys(stamp):
        return F.struct(*times.snapshot_keys(times.parse_run_stamp(stamp)).values())

    assert_function_outputs(
        spark,
        parse_keys,
        {
            "2025031116": (date(2025, 3, 12), 1),
            "2025031124": (None, None),
            "": (None, None),
        },
    )
    assert Snapshot.from_stamp("2025031116") == Snapshot.at(
        datetime(2025, 3, 11, 16, 59, tzinfo=UTC)
    )
    assert Snapshot.from_stamp("2025031116") == (date(2025, 3, 12), 1)


@pytest.mark.parametrize("stamp", ["2025031124", "202503111", "2025-03-11", ""])
def test_rejects_invalid_run_stamp(stamp):
    with pytest.raises(ValueError):
        Snapshot.from_stamp(stamp)


def test_run_time_requires_utc_offset():
    with pytest.raises(ValueError, match="offset"):
        Snapshot.at(datetime(2025, 3, 11, 10))


def test_yearly_pay_parses_only_annual_amounts(spark):
    cases = {
        "3,000~3,200만원": 3000,
        "2800만원 이상": 2800,
        "1억원 이상": None,
        "월 300만원 이상": None,
        None: None,
    }
    assert_function_outputs(spark, salary.yearly_pay, cases)


def test_body_must_be_exactly_one_json_object(spark):
    # The malformed bodies are synthetic test data.
    malformed = [
        "",
        "null",
        "[{}]",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}}',
        "{},{}",
        '{"a":1},"b":2',
        "{'a':1}",
        '{"a":NaN}',
    ]
    cases = dict.fromkeys([*malformed, None], False) | dict.fromkeys(
        ["{}", ' {"jobs": [1]}\n', '{"a":1,"a":2}'], True
    )
    assert_function_outputs(
        spark, lambda body: payloads.is_json_object(payloads.parse_body(body)), cases
    )


def test_unescape_astral_outputs_literal_emoji_and_preserves_escaped_backslashes(spark):
    assert_function_outputs(
        spark,
        payloads.unescape_astral,
        {r'"😀 \\uD83D\\uDE00 \n"': r'"😀 \\uD83D\\uDE00 \n"'},
    )
