"""Tests for the string parsers. The malformed values are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapforge.functions.text import is_blank, to_date, to_integer, to_number, to_seconds
from tests.support import assert_rows, make_df


def assert_parses(spark, parser, expected: dict) -> None:
    df = make_df(spark, "text string", [(text,) for text in expected]).repartition(2)
    assert_rows(df.select("text", parser("text")), expected.items())


def test_parses_numbers(spark):
    valid = {
        "7": 7.0,
        " 7 ": 7.0,
        "\t7\n": 7.0,
        "7.0": 7.0,
        "7e0": 7.0,
        "+.5": 0.5,
        "-2.": -2.0,
        "1E-2": 0.01,
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        ".",
        "7d",
        "7f",
        "7,5",
        "1_0",
        "1 0",
        "0x10",
        "NA",
        "NaN",
        "inf",
        "1e999",
        "７",
    ]
    assert_parses(spark, to_number, valid | dict.fromkeys(invalid))


def test_parses_durations(spark):
    valid = {
        "1:29.374": 89.374,
        "32:04.660": 1924.66,
        "+22.457": 22.457,
        "1:30:00.5": 5400.5,
        "+1:05.25": 65.25,
        " 59 ": 59.0,
        "1:75": 135.0,
        "-1:30": -30.0,
        "1:-30": 30.0,
        "++5": 5.0,
        "+ 1 : 5": 65.0,
        "1:2e1\t": 80.0,
        "99999999999999999999:0": 6e21,
    }
    invalid = [
        None,
        "",
        "+",
        "+++5",
        "+1 Lap",
        "1.5:30",
        "1:",
        ":41.2",
        "1:2:3:4",
        "1,5",
        "1d",
        "inf",
        "1:1e999",
    ]
    assert_parses(spark, to_seconds, valid | dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, database=None)
@given(millis=st.lists(st.integers(0, 10**9), min_size=20, max_size=50))
def test_formatted_duration_round_trips(spark, millis):
    expected = {
        f"{n // 3_600_000}:{n // 60_000 % 60:02d}:{n % 60_000 / 1000:06.3f}": n / 1000
        for n in millis
    }
    assert_parses(spark, to_seconds, expected)


@pytest.mark.parametrize(("data_type", "digits"), [("int", 9), ("bigint", 18)])
def test_to_integer_accepts_only_digits_within_length_limit(spark, data_type, digits):
    valid = {"007": 7, "9" * digits: 10**digits - 1}
    invalid = [None, "", " 7", "7\n", "+7", "7.0", "７", "1" * (digits + 1)]
    assert_parses(
        spark, lambda text: to_integer(text, data_type), valid | dict.fromkeys(invalid)
    )


def test_parses_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), " 1898-06-09\t": date(1898, 6, 9)}
    invalid = [
        None,
        "",
        "TBC",
        "2023-02-29",
        "2024-13-01",
        "0000-00-00",
        "2024-3-1",
        "2024",
        "2024-03-01 12:00",
    ]
    assert_parses(spark, to_date, valid | dict.fromkeys(invalid))


def test_detects_blank_values(spark):
    assert_parses(
        spark, is_blank, {None: True, "": True, " \t\n": True, " x": False, "NA": False}
    )
