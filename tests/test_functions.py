"""Test column expressions against Python's standard parsers. Malformed inputs are synthetic."""

import csv
import itertools
import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from linesift import DEFAULT_RULE
from linesift.errors import InvalidInputError
from linesift.functions import clock
from linesift.functions.counts import byte_count, parse_count, plain_decimal
from linesift.functions.text import has_unclosed_quote, split_fields, switch_code
from linesift.operators.hour_ranges import MAX_RANGES, HourRanges
from tests.builders import make_dataframe


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def parse_start_times(spark, date_format: str, values) -> list:
    start_format = clock.StartFormat.of(date_format)
    return evaluate(
        spark, lambda col: clock.parse_start_timestamp(col, *start_format), values
    )


def test_count_parsing_accepts_only_finite_decimals(spark):
    valid = {
        "12": 12,
        "007": 7,
        " +7 ": 7,
        "-4": -4,
        ".5": 0.5,
        "5.": 5,
        "2.5E4": 25e3,
        "9" * 30: 1e30,
    }
    invalid = [
        None,
        "",
        " ",
        "\t5",
        "5\n",
        *"- . NaN Infinity 1e999 15d 0x1p3 12,5 １２".split(),
    ]
    assert evaluate(spark, parse_count, valid) == list(valid.values())
    assert evaluate(spark, parse_count, invalid) == [None] * len(invalid)
    assert evaluate(spark, byte_count, invalid) == [0] * len(invalid)


def test_byte_count_normalizes_negative_zero(spark):
    zeros = evaluate(spark, byte_count, ["-0", "-0.0"])
    assert [math.copysign(1, zero) for zero in zeros] == [1, 1]


def test_flag_uses_strict_threshold_and_treats_zero_download_as_one_byte(spark):
    expected = {
        (924.0, 1000.0): False,
        (925.0, 1000.0): True,
        (1.0, 0.0): True,
        (0.0, 0.0): False,
        (0.5, 0.25): True,
        (-5.0, -1.0): True,
        (5.0, -1.0): False,
        (math.inf, math.inf): False,
    }
    flags_df = make_dataframe(spark, expected, "up_tx double, down_tx double").select(
        DEFAULT_RULE.flags()
    )
    assert [row[0] for row in flags_df.collect()] == list(expected.values())


def test_large_counts_are_formatted_without_scientific_notation(spark):
    formatted = evaluate(
        spark, plain_decimal, [12345678.0, 1e10 + 0.25, 200.0, 0.0, -0.5], "double"
    )
    assert formatted == ["12345678", "10000000000.25", "200", "0", "-0.5"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_formatted_counts_round_trip_exactly(spark, numbers):
    assert [
        float(text) for text in evaluate(spark, plain_decimal, numbers, "double")
    ] == numbers


@pytest.mark.parametrize(
    "date_format",
    [
        "%d-%m-%Y %H:%M:%S",
        "%Y%m%dT%H%M%S",
        "%Hh%M'%S [%m.%d.%Y] \\$ 100%%",
        "%d/%m/%Y г. %H:%M",
        "%d/%m/%y %H:%M",
        "%a %d-%b-%Y %I:%M:%S %p",
        "%p%I%M %A, %B %d, %y",
        "%Y.%j %H:%M:%S,%f",
        "%j%y",
        "%Y-%m-%dT%H:%M:%S.%f",
    ],
)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(moments=st.lists(st.datetimes(min_value=datetime(1000, 1, 1)), min_size=20))
def test_start_time_parsing_matches_strptime(spark, date_format, moments):
    formatted = [ts.strftime(date_format) for ts in moments]
    expected = [datetime.strptime(text, date_format) for text in formatted]
    assert parse_start_times(spark, date_format, formatted) == expected


def test_invalid_or_partially_matching_start_times_parse_to_null(spark):
    invalid = [
        None,
        "",
        "30-02-2024 10:00:00",
        "01-03-2024 24:00:00",
        "01-03-2024 10:00:60",
        "01-03-24 10:00:00",
        "01-03-0000 10:00:00",
        "001-03-2024 10:00:00",
        "01-03-2024",
        " 01-03-2024 10:00:00",
        "01-03-2024 10:00:00\n",
        "2024-03-01 10:00:00",
    ]
    assert parse_start_times(spark, "%d-%m-%Y %H:%M:%S", invalid) == [None] * len(
        invalid
    )


@pytest.mark.parametrize(
    ("date_format", "expected"),
    [
        (
            "%d %b %y %I %p",
            {
                "1 FEB 69 12 am": datetime(1969, 2, 1),
                "29 feb 68 12 PM": datetime(2068, 2, 29, 12),
                **dict.fromkeys(
                    [None, "", "29 Feb 23 1 AM", "1 Feb 24 0 AM", "1 Feb 24 13 PM"]
                ),
                **dict.fromkeys(
                    ["1 Fbr 24 1 AM", "1 February 24 1 AM", "1 Feb 2024 1 AM"]
                ),
            },
        ),
        (
            "%Y.%j %H",
            {
                "2024.366 1": datetime(2024, 12, 31, 1),
                "0001.5 0": datetime(1, 1, 5),
                **dict.fromkeys(
                    ["2023.366 0", "2024.000 0", "2024.1 24", "9999.999 0"]
                ),
            },
        ),
        (
            "%Y-%m-%d %S.%f%z",
            {
                "2024-03-10 01.25+0300": datetime(2024, 3, 10, 0, 0, 1, 250_000),
                "2024-03-10 01.000001-05:30": datetime(2024, 3, 10, 0, 0, 1, 1),
                **dict.fromkeys(
                    ["2024-03-10 01.25", "2024-03-10 01.25+2500", "2024-03-10 60.1Z"]
                ),
            },
        ),
    ],
)
def test_uncommon_directive_edge_cases(spark, date_format, expected):
    assert parse_start_times(spark, date_format, expected) == list(expected.values())


def test_only_undelimited_fields_require_zero_padding(spark):
    start_times = parse_start_times(
        spark, "%Y%m%d %H:%M:%S", ["20240301 1:2:3", "2024031 01:02:03"]
    )
    assert start_times == [datetime(2024, 3, 1, 1, 2, 3), None]


@pytest.mark.parametrize("date_format", ["%G-W%V", "%Y-%m-%d %"])
def test_unsupported_directives_are_rejected(date_format):
    with pytest.raises(InvalidInputError, match="unsupported directive"):
        clock.StartFormat.of(date_format)


def test_hour_functions_ignore_session_time_zone_and_support_pre_epoch_dates(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59),
        datetime(9999, 12, 31, 23),
    ]
    df = make_dataframe(spark, [(ts,) for ts in timestamps], "moment timestamp_ntz")
    df = df.withColumn("hour_no", clock.hour_number(F.col("moment")))
    time_parts_df = df.select(
        clock.hour_start(), clock.session_day(), clock.hour_of_day(), clock.week_day()
    )
    assert time_parts_df.collect() == [
        (ts.replace(minute=0), ts.date(), ts.hour, ts.isoweekday()) for ts in timestamps
    ]
    assert df.first().hour_no == clock.first_hour_of(date(2024, 3, 10)) + 2


def test_seconds_between_floors_fractional_seconds(spark):
    start = datetime(2024, 3, 10, 1)
    end = datetime(2024, 3, 10, 4, 0, 0, 1)
    df = make_dataframe(
        spark, [(start, end), (end, start)], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(clock.seconds_between(df.a, df.b)).collect() == [
        (10800,),
        (-10801,),
    ]


def test_extracts_switch_code_from_file_name(spark):
    file_names = [
        "psx_a1_x_y.csv",
        "psx_a1.csv",
        "psx__x.csv",
        "PSX_a1_x.csv",
        "old/psx_a1_x.csv",
        "psx",
    ]
    assert evaluate(spark, switch_code, file_names) == [
        "a1",
        "a1.csv",
        None,
        None,
        None,
        None,
    ]


def parse_lines(spark, delimiter: str, lines) -> list:
    """Split each line into fields, returning None for lines with an unclosed quote."""

    def parse_line(line):
        dialect = lit(delimiter), lit(re.escape(delimiter))
        return when(~has_unclosed_quote(line, *dialect), split_fields(line, *dialect))

    return evaluate(spark, parse_line, lines)


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_split_fields_matches_csv_module_for_all_short_lines(spark, delimiter):
    def parse_with_csv_module(line: str):
        rows = list(csv.reader([line, "next line"], delimiter=delimiter))
        return rows[0] if len(rows) == 2 else None

    alphabet = ["a", '"', delimiter]
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    assert parse_lines(spark, delimiter, lines) == [
        parse_with_csv_module(line) for line in lines
    ]


def test_split_fields_handles_long_fields_and_multichar_delimiters(spark):
    long_field = 'hop:: "x" ' * 50_000
    line = 'a:b::"' + long_field.replace('"', '""') + '"::' + "z" * 100_000
    assert parse_lines(spark, "::", [line]) == [["a:b", long_field, "z" * 100_000]]


@settings(database=None)
@given(st.sets(st.integers(-200, 200), max_size=120))
def test_hour_ranges_respect_max_ranges_and_cover_every_day(days):
    ranges = HourRanges(days).ranges
    assert len(ranges) <= MAX_RANGES
    assert all(
        any(start <= 24 * day <= end - 23 for start, end in ranges) for day in days
    )


def test_outlier_date_does_not_widen_hour_ranges():
    assert HourRanges([0, 1000, 1001]).ranges == [(0, 23), (24_000, 24_047)]
