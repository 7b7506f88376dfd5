"""Test parsing and formatting of feed values. All malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from daybook.functions import numbers, times
from daybook.functions.csv import split_record
from daybook.functions.json import object_keys, parse_document
from daybook.functions.symbols import parse_symbol_list
from daybook.functions.text import field_name, flat_name, second_token
from tests.awkward_data import INVALID_TIMESTAMPS, INF, NAN
from tests.support import create_df


def apply(spark, function, values, data_type="string"):
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return df.orderBy("place").select(function(col("value"))).toArrow()[0].to_pylist()


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert dict(zip(expected, apply(spark, function, expected, data_type))) == expected


def test_parse_number_is_stricter_than_cast(spark):
    valid_cases = {
        "12": 12.0,
        "-0.5": -0.5,
        ".5": 0.5,
        "5.": 5.0,
        "3.1e+06": 3.1e6,
        " \t7\r\n": 7.0,
    }
    invalid_cases = dict.fromkeys(
        [
            "n/a",
            "1,204.50",
            "7d",
            "1f",
            "0x1p3",
            "NaN",
            "inf",
            "1e999",
            ".",
            "1e",
            "\f1",
            "",
            None,
        ]
    )
    assert_function_outputs(spark, numbers.parse_number, valid_cases | invalid_cases)


def test_parse_integer_accepts_only_sign_and_digits(spark):
    valid_cases = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    assert_function_outputs(
        spark,
        numbers.parse_integer,
        valid_cases | dict.fromkeys([" 1", "1\n", "1.0", "1e3", str(2**63), ""]),
    )


def test_parse_whole_number_truncates_and_preserves_integer_precision(spark):
    expected = {
        "12.9": 12,
        "-12.9": -12,
        "3.1e+06": 3_100_000,
        "9007199254740993": 2**53 + 1,
        "1e19": None,
        "7d": None,
    }
    assert_function_outputs(spark, numbers.parse_whole_number, expected)


def test_truncate_returns_null_outside_int64_range(spark):
    values = [-0.9, 2.0**63, -(2.0**63), NAN, INF, None]
    assert apply(spark, numbers.truncate, values, "double") == [
        0,
        None,
        -(2**63),
        None,
        None,
        None,
    ]


def test_strict_truncate_raises_on_fractional_value(spark):
    def truncate_strict(value):
        return numbers.truncate(value, strict=True)

    assert apply(spark, truncate_strict, [3.0, None], "double") == [3, None]
    with pytest.raises(Exception, match="3.5 is not a whole number"):
        apply(spark, truncate_strict, [3.5], "double")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_time_preserves_wall_clock_time(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid_cases = {
        "2024-01-03": datetime(2024, 1, 3),
        "2024-01-03 23:30:00-05:00": datetime(2024, 1, 3, 23, 30),
        "2025-03-09T02:30:00.25Z": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        "0001-01-01": datetime.min,
    }
    assert_function_outputs(
        spark,
        times.parse_time,
        valid_cases | dict.fromkeys([*INVALID_TIMESTAMPS, "2024-01-03\n", None]),
    )


def test_iso_time_omits_fractional_seconds_when_zero(spark):
    timestamps = [
        datetime(2025, 9, 24, 0, 5),
        datetime(2025, 9, 24, 0, 5, 0, 500_000),
        datetime.min,
    ]
    assert apply(spark, times.iso_time, timestamps, "timestamp_ntz") == [
        ts.isoformat() for ts in timestamps
    ]


def test_period_numbers_convert_back_to_period_start(spark):
    timestamps = [
        datetime(1969, 12, 20, 5, 59) + timedelta(hours=23 * n) for n in range(40)
    ] + [datetime.max]

    def get_period_starts(to_number, to_start):
        return apply(
            spark, lambda ts: to_start(to_number(ts)), timestamps, "timestamp_ntz"
        )

    assert get_period_starts(times.hour_number, times.hour_of_number) == [
        datetime(*ts.timetuple()[:4]) for ts in timestamps
    ]
    assert get_period_starts(times.week_number, times.week_of_number) == [
        ts.date() - timedelta(ts.weekday()) for ts in timestamps
    ]
    assert get_period_starts(times.month_number, times.month_of_number) == [
        date(ts.year, ts.month, 1) for ts in timestamps
    ]


def test_parse_document_requires_exactly_one_json_value(spark):
    invalid_cases = dict.fromkeys(
        [
            '{"a": 1} junk',
            '{"a": 1},{"a": 1}',
            '{"a": 1}]',
            '{"a": 1',
            "{'a': 1}",
            "[]",
            "",
            None,
        ]
    )
    assert_function_outputs(
        spark,
        lambda text: object_keys(parse_document(text)),
        {' {"a": {"b": 1}}\n': ["a"], "{}": []} | invalid_cases,
    )


def test_parse_symbol_list_falls_back_from_json_to_comma_separated(spark):
    expected = {
        '[" aaa ", "AAA", null, 7, "", ["X"], "b.b"]': ["AAA", "B.B"],
        " aaa,\tbbb, ,é": ["AAA", "BBB", "é"],
        '["A", "B"': ['["A"', '"B"'],
        '"A"': ['"A"'],
        "[]": [],
        None: None,
    }
    assert_function_outputs(spark, parse_symbol_list, expected)


def test_derives_field_names_from_keys_and_headers(spark):
    assert_function_outputs(
        spark,
        second_token,
        {
            "4. close": "close",
            "5. adjusted close": "adjusted",
            "1.  x": "",
            "open": None,
        },
    )
    assert_function_outputs(spark, field_name, {"Adj Close": "ADJ_CLOSE"})
    assert apply(spark, flat_name, [["A", "", None, "Close"], []], "array<string>") == [
        "A_Close",
        "",
    ]


def test_split_record_returns_null_for_malformed_quoting(spark):
    assert_function_outputs(
        spark,
        split_record,
        dict.fromkeys(['a"b', '"a"b', '"a', ' "a"', '"a" ,b', '"""']),
    )


def test_split_record_handles_long_quoted_line_without_stack_overflow(spark):
    line = ",".join(['"' + 'x""' * 50_000 + '"'] + ['"y"'] * 50_000)
    assert apply(spark, lambda text: size(split_record(text)), [line]) == [50_001]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text(alphabet='a,"\\ é😀', max_size=5), min_size=1, max_size=4),
        min_size=20,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_record_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply(spark, split_record, buffer.getvalue().splitlines()) == records
