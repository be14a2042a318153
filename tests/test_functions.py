"""Test column expressions against plain Python. All malformed inputs are synthetic."""

import json
import re
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, transform, when

from playlog.functions import csv_text, numbers, text, times
from playlog.functions.json_text import with_json_object
from playlog.schemas import POLL_PAYLOAD
from tests.support import at, item


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply(function, schema, values):
        df = spark.createDataFrame(
            [v if isinstance(v, tuple) else (v,) for v in values], schema
        )
        return df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()

    return apply


def test_parse_time_accepts_only_valid_timestamps_in_supported_format(evaluate):
    cases = {
        "2024-03-10T02:30:00Z": at("2024-03-10 02:30"),
        "2024-02-29 23:59:59.000001": at("2024-02-29 23:59:59.000001"),
        "2024-01-01T00:00:00.5Z": at("2024-01-01 00:00:00.5"),
    } | dict.fromkeys(
        [
            "2023-02-29T00:00:00",
            "0000-01-01T00:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T23:59:60",
            "2024-01-01T00:00:00.1234567",
            "2024-01-01T00:00:00+01:00",
            "2024-1-1T00:00:00",
            "2024-01-01",
            " 2024-01-01T00:00:00",
            "2024-01-01T00:00:00\n",
            "",
            None,
        ]
    )
    assert evaluate(times.parse_time, "t string", cases) == list(cases.values())


def test_format_time_omits_zero_fractional_seconds(evaluate):
    expected = [
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.120000",
        "2024-01-01 00:00:00.000001",
    ]
    assert evaluate(times.format_time, "t timestamp_ntz", map(at, expected)) == expected


def test_weeks_begin_on_sunday(evaluate):
    days = [*(date(2024, 1, day) for day in (1, 6, 7, 8)), date(2021, 1, 4)]
    assert evaluate(times.sunday_week_number, "d date", days) == [52, 52, 1, 1, 53]


def test_epoch_seconds_round_down_before_and_after_epoch(evaluate):
    timestamps = [at("2024-01-01 00:00:01.750"), at("1969-12-31 23:59:59.250")]
    assert evaluate(times.epoch_seconds, "t timestamp_ntz", timestamps) == [
        1704067201,
        -1,
    ]


def test_timezone_aware_run_time_converts_to_utc_and_local():
    tokyo_time = datetime(2025, 5, 1, 2, tzinfo=timezone(timedelta(hours=9)))
    assert times.as_utc(tokyo_time) == at("2025-04-30 17:00")
    assert times.as_local(tokyo_time) == at("2025-04-30 12:00")


@given(
    st.lists(
        st.tuples(st.integers(-(10**16), 10**16), st.integers(-400, 400)), min_size=50
    )
)
def test_hundredths_are_exact_and_round_half_away_from_zero(evaluate, pairs):
    def exact_hundredths(numerator, denominator):
        magnitude = int(abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2))
        return magnitude if numerator * denominator >= 0 else -magnitude

    pairs = [*pairs, (60_300, 60_000), (-1, 200), (1, -201)]
    expected = [exact_hundredths(*pair) if pair[1] else None for pair in pairs]
    assert evaluate(numbers.hundredths, "a long, b long", pairs) == expected


def test_normalize_name_normalizes_case_and_spaces_but_preserves_accents_and_tabs(
    evaluate,
):
    names = ["  The   CAFÉ ", "a\tb\t", "   ", None]
    assert evaluate(text.normalize_name, "n string", names) == [
        "the café",
        "a\tb\t",
        None,
        None,
    ]


SEARCH_TEXT = st.text("aAbσΣ🌙%_\\\n.", max_size=5)


@given(st.lists(st.tuples(SEARCH_TEXT, SEARCH_TEXT), min_size=150))
def test_name_search_follows_like_wildcard_rules(evaluate, pairs):
    def matches_in_python(name, search_term):
        tokens = re.findall(r"\\.|.", f"%{search_term}%", re.DOTALL)
        pattern = "".join(
            {"%": ".*", "_": "."}.get(t) or re.escape(t[-1]) for t in tokens
        )
        return bool(re.fullmatch(pattern, name, re.DOTALL | re.IGNORECASE))

    def matches_in_spark(name, search_term):
        return text.name_matches(name, text.search_pattern(search_term))

    pairs = [*pairs, ("ΟΔΟΣ", "σ"), ("İz", "_z"), ("ABC", "a_c"), ("50%", "50\\")]
    assert evaluate(matches_in_spark, "a string, b string", pairs) == [
        matches_in_python(*pair) for pair in pairs
    ]


def test_json_object_validation_matches_python_parser(spark):
    def is_json_object(body):
        try:
            return isinstance(json.loads(body, parse_constant=int), dict)
        except ValueError:
            return False

    valid_json = json.dumps(
        {"items": [item("2024-01-01T00:00:00Z")], "more": [1.5, {"a": "é"}]}
    )
    offsets = range(len(valid_json) + 1)
    bodies = {
        *(valid_json[:i] for i in offsets),
        *(valid_json[:i] + valid_json[i + 1 :] for i in offsets),
        *(
            valid_json[:i] + char + valid_json[i:]
            for i in offsets
            for char in '{}[],:"\\\n x0'
        ),
        *(
            "null",
            "3",
            '"x"',
            "[{}]",
            "{},{}",
            "{}{}",
            '{"a":NaN}',
            '{"a":1,"a":2}',
            " {} ",
        ),
        *(
            '{"items":3}',
            '{"items":{}}',
            '{"items":[3,null]}',
            '{}],"a":[',
            "{},null]}",
        ),
    }
    df = spark.createDataFrame([(body,) for body in bodies], "payload string")
    parsed_df = with_json_object(df, "body", col("payload"), POLL_PAYLOAD)
    valid_payloads = {
        row.payload for row in parsed_df.filter("body IS NOT NULL").collect()
    }
    assert valid_payloads == set(filter(is_json_object, bodies))


def test_json_type_mismatch_nulls_only_affected_value(spark):
    items = [7, item("first", duration_ms="long"), item("second", album=[])]
    df = spark.createDataFrame([(json.dumps({"items": items}),)], "payload string")
    (row,) = with_json_object(df, "body", col("payload"), POLL_PAYLOAD).collect()
    invalid_item, first, second = row.body["items"]
    assert (invalid_item.played_at, invalid_item.track) == (None, None)
    assert (first.played_at, first.track.id, first.track.duration_ms) == (
        "first",
        "t1",
        None,
    )
    assert first.track.album.id == "al1"
    assert (second.played_at, second.track.id, second.track.album) == (
        "second",
        "t1",
        None,
    )


def naive_parse_csv(body, num_columns):
    """Parse CSV text into records, returning None if it is malformed."""
    records, fields, remaining = [], [], body
    while remaining or fields:
        if remaining.startswith('"'):
            end = remaining[1:].replace('""', "..").find('"') + 1
            if not end:
                return None
            value, remaining = remaining[1:end].replace('""', '"'), remaining[end + 1 :]
        else:
            end = min(
                f"{remaining} {delimiter}".find(delimiter)
                for delimiter in (",", "\n", "\r\n", '"')
            )
            value, remaining = remaining[:end] or None, remaining[end:]
        fields.append(value)
        if remaining.startswith(","):
            remaining = remaining[1:]
        elif len(fields) == num_columns and (
            not remaining or remaining.startswith(("\n", "\r\n"))
        ):
            records, fields, remaining = (
                [*records, fields],
                [],
                remaining.partition("\n")[2],
            )
        else:
            return None
    return records


def split_with_spark(body):
    lines = csv_text.extract_leading_records(body, 2)
    return when(array_join(lines, "") == body, transform(lines, csv_text.split_fields))


CSV_FRAGMENTS = [
    "a,b\n",
    ",",
    "\n",
    "\r\n",
    "\r",
    '"',
    '""',
    '"x,\n""y"',
    "🌙",
    " ",
    "\\",
    ',""\n',
]


@given(
    st.lists(
        st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=6).map("".join), min_size=150
    )
)
def test_csv_parsing_matches_reference_parser(evaluate, bodies):
    expected = [naive_parse_csv(body, 2) for body in bodies]
    assert evaluate(split_with_spark, "body string", bodies) == expected


def test_large_csv_files_and_fields_parse_without_truncation(evaluate):
    long_value = 'a"\n' * 100_000
    body = "x,y\n" * 50_000 + 'z,"' + long_value.replace('"', '""') + '"'
    (records,) = evaluate(split_with_spark, "body string", [body])
    assert (len(records), records[-1]) == (50_001, ["z", long_value])


def test_csv_header_is_skipped_regardless_of_content(evaluate):
    cases = dict.fromkeys(["a,b\r\nrest", '"a\nb",c\nrest', 'a"b\nrest'], "rest")
    cases |= {"a,b": "", "": ""}
    assert evaluate(csv_text.after_header, "content string", cases) == list(
        cases.values()
    )


def test_archived_durations_round_half_away_from_zero(evaluate):
    cases = {"161584.0": 161584, "2.5": 3, "-2.5": -3}
    cases |= {"2.4" + "9" * 50: 2, "2147483647.4": 2**31 - 1}
    cases |= dict.fromkeys(["2147483647.5", "3m25s", "1e3", " 1", "."])
    assert evaluate(csv_text.parse_rounded_int, "t string", cases) == list(
        cases.values()
    )
