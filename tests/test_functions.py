"""Tests for column expressions: JSON values, UTC timestamps, ratios and text."""

from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from askledger.functions import times
from askledger.functions.json_values import (
    document,
    label_of,
    text_of,
    with_json_fields,
)
from askledger.functions.ratios import percentage, rounded_ratio
from askledger.functions.text import engine_of, host_of
from askledger.periods import Period
from tests.builders import at, create_df_from_columns
from tests.comparison import assert_rows_equal, collect_rows


def parse_each(spark, cases, field):
    parsed_df = with_json_fields(
        create_df_from_columns(spark, text=list(cases)), "text", {"value": field}
    )
    return dict(collect_rows(parsed_df))


def apply_to_each(spark, cases, column_fn):
    input_df = create_df_from_columns(spark, value=list(cases))
    return dict(
        collect_rows(
            input_df.select("value", column_fn(F.col("value")).alias("result"))
        )
    )


def test_text_of_extracts_only_scalars(spark):
    cases = {
        '{"a": "x"}': "x",
        '{"a": ""}': "",
        '{"a": "\\ud55c \\"q\\""}': '한 "q"',
        '{"a": "{\\"looks\\": \\"nested\\"}"}': '{"looks": "nested"}',
        '{"a": 9999999999999999999}': "9999999999999999999",
        '{"a": true}': "true",
        '{"a": null}': None,
        '{"a": {}}': None,
        '{"a": ["x"]}': None,
        '{"A": "x"}': None,
        '[{"a": "x"}]': None,
        None: None,
    }
    assert parse_each(spark, cases, text_of("a")) == cases


def test_json_validation_checks_entire_document(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": 1',
        '{"a": 1} and more',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}]',
    ]
    cases = dict.fromkeys([*malformed, "{'a': 1}", '{"a": 1,}', "", " ", None], False)
    cases |= dict.fromkeys([' {"a": 1}\n', "[]", "null", "7"], True)
    assert parse_each(spark, cases, document().in_valid_document()) == cases


def test_dots_and_slashes_in_keys_are_literal(spark):
    cases = {'{"a.b/c": "flat"}': "flat", '{"a": {"b/c": "nested"}}': None}
    assert parse_each(spark, cases, text_of("a.b/c")) == cases


def test_label_extraction_matches_full_json_parsing(spark):
    filler_fields = "".join(f'"k{i}":"v",' for i in range(20_000))
    cases = {
        '{"a.b/c":"plain"}': "plain",
        '{"x":"a.b/c","a.b/c":"","ya.b/c":"y"}': "",
        '{"x":"y"}': None,
        "{}": None,
        "{" + filler_fields + '"a.b/c":"last"}': "last",
        '{ "a.b/c" : "spaced" }': "spaced",
        '{"a.b\\/c":"\\"한\\""}': '"한"',
        '{"a.b/c":7}': "7",
        '{"x":{"a.b/c":"nested"}}': None,
        '{"a.b/c":"cut off"': None,
        '{"a.b/c":"followed"}}': None,
        None: None,
    }
    assert apply_to_each(spark, cases, lambda _: label_of("value", "a.b/c")) == cases
    assert parse_each(spark, cases, text_of("a.b/c")) == cases


def test_non_array_values_yield_no_elements(spark):
    cases = {
        '{"a": [{"b": [{"c": 1}, 5, {}]}, {"b": "x"}, null, {"b": [{"c": "y"}]}]}': (
            ("1", None, None, "y")
        ),
        '{"a": [{"B": [{"c": 1}]}]}': (),
        '{"a": {"b": [{"c": 1}]}}': (),
        "{}": (),
        None: (),
    }
    assert parse_each(spark, cases, document().texts("a[].b[]", "c")) == cases


def test_host_of_parses_urls_leniently(spark):
    cases = {
        "https://Docs.Example/a": "Docs.Example",
        "https://me@wiki.example:8080/x?to=a@b.example#c": "wiki.example",
        "//cdn.example": "cdn.example",
        "no_scheme.example/a b": "no_scheme.example",
        "plain.example:80?q=http://other.example": "plain.example",
        "http://[::1]:80/": "[::1]",
        "file:///etc/hosts": None,
        "": None,
        None: None,
    }
    assert apply_to_each(spark, cases, host_of) == cases


def test_engine_of_returns_first_non_empty_engine_id(spark):
    cases = {
        "p/engines/e1/a": "e1",
        "p/engines//engines/e2": "e2",
        "p/engines/": None,
        "p": None,
    }
    assert apply_to_each(spark, cases, engine_of) == cases


def test_parses_only_valid_rfc_3339_timestamps(spark):
    cases = {
        "2024-04-28T10:00:00Z": at("2024-04-28 10:00"),
        "2024-04-28t10:00:00.5z": at("2024-04-28 10:00:00.5"),
        "2024-04-28T10:00:00.999999999+09:00": at("2024-04-28 01:00:00.999999"),
        "2024-04-28T23:00:00-03:30": at("2024-04-29 02:30"),
    }
    invalid = [
        "2024-04-31T10:00:00Z",
        "2024-04-28T25:00:00Z",
        "2024-04-28T10:00:00",
        "2024-04-28",
    ]
    cases |= dict.fromkeys([*invalid, "2024-04-28T10:00:00Z\n", "now", "", None])
    assert apply_to_each(spark, cases, times.parse_instant) == cases


def test_calendar_functions_use_utc(spark):
    timestamps = [
        at("2024-03-10 00:00"),
        at("2024-03-31 23:59:59.999999"),
        at("1969-12-31 05:30"),
    ]
    result = create_df_from_columns(spark, t=timestamps).select(
        times.utc_day("t"),
        times.utc_month("t"),
        times.utc_hour("t"),
        times.weekday_name("t"),
        times.ceil_to("t", times.HOUR),
    )
    assert collect_rows(result) == [
        (at("2024-03-10"), date(2024, 3, 1), 0, "Sunday", at("2024-03-10 00:00")),
        (at("2024-03-31"), date(2024, 3, 1), 23, "Sunday", at("2024-04-01 00:00")),
        (at("1969-12-31"), date(1969, 12, 1), 5, "Wednesday", at("1969-12-31 06:00")),
    ]


def test_millis_between_truncates_toward_zero_across_dst_transition(spark):
    start = at("2024-03-10 05:29:59")
    ends = [start + timedelta(microseconds=micros) for micros in (2_001_999, -1999, -1)]
    intervals_df = create_df_from_columns(spark, start=[start] * 3, end=ends)
    assert collect_rows(intervals_df.select(times.millis_between("start", "end"))) == [
        (2001,),
        (-1,),
        (0,),
    ]


@settings(max_examples=5)
@given(
    st.lists(st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 4000)), min_size=50)
)
def test_ratios_round_half_away_from_zero(spark, pairs):
    pairs = [*pairs, (201, 200), (-201, 200), (1, 8), (29, 20000)]

    def round_to_hundredths(value):
        return int(abs(value) * 100 + Fraction(1, 2)) / (100 if value >= 0 else -100)

    numerators, denominators = zip(*pairs)
    result = create_df_from_columns(spark, n=numerators, d=denominators).select(
        rounded_ratio("n", "d"), percentage("n", "d")
    )
    ratios = [Fraction(*pair) for pair in pairs]
    assert_rows_equal(
        result,
        [
            (round_to_hundredths(ratio), round_to_hundredths(100 * ratio))
            for ratio in ratios
        ],
    )


def test_ratio_with_zero_denominator_is_null(spark):
    assert collect_rows(spark.range(1).select(rounded_ratio(F.lit(1), F.lit(0)))) == [
        (None,)
    ]


def test_window_has_exact_start_and_unbounded_end():
    seoul_time = datetime(2024, 5, 1, 15, tzinfo=timezone(timedelta(hours=9)))
    assert Period.window(seoul_time) == Period(start=at("2024-02-01 06:00"))
    assert Period.window(seoul_time, 0) == Period()
    with pytest.raises(ValueError, match="window"):
        Period.window(seoul_time, -1)


def test_period_includes_start_and_excludes_end(spark):
    march = Period.of_days(date(2024, 3, 1), date(2024, 3, 31))
    boundaries = [
        "2024-02-29 23:59:59.999999",
        "2024-03-01",
        "2024-03-31 23:59:59.999999",
        "2024-04-01",
    ]
    filtered_df = march.restrict(
        create_df_from_columns(spark, timestamp=list(map(at, boundaries)))
    )
    assert_rows_equal(filtered_df, [(at(boundaries[1]),), (at(boundaries[2]),)])
    assert Period.covering(filtered_df) == march
    assert date(2024, 3, 31) in march and date(2024, 4, 1) not in march
    with pytest.raises(ValueError, match="before its start"):
        Period(march.end, march.start)
