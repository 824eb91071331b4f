"""Edge cases of the text, number and time rules, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallystack.functions.parse import parse_decimal, parse_utc_timestamp
from tallystack.functions.text import digits_only, strip_ws, title_case, word_count
from tallystack.operators.clean import standardize_region


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_white_space(spark):
    got = one_col(spark, ["\t a b \n", " x　", "", None, "  "], strip_ws)
    assert got == ["a b", "x", "", None, ""]


def test_title_case_follows_cased_letter_rule(spark):
    values = ["o'brien anne-marie", "ÉLODIE", "3rd  avenue", "NA", "", None, "mcDONALD's", "राम वि"]
    got = one_col(spark, values, lambda c: title_case(strip_ws(c)))
    assert got == [v.strip().title() if v is not None else None for v in values]


def test_title_case_is_idempotent(spark):
    values = ["o'brien anne-marie", "ÉLODIE x", "a b", "x-y-z'q"]
    once = one_col(spark, values, title_case)
    twice = one_col(spark, once, title_case)
    assert once == twice


def test_word_count_and_empty(spark):
    got = one_col(spark, ["O'Brien Anne-Marie", "", "a\t\tb  c", "   "], word_count)
    assert got == [2, 0, 3, 0]


def test_phone_digits(spark):
    got = one_col(spark, ["912-345-6781", "+91 9123456781", "n/a", "", None, "(100) 695 0111\t"], digits_only)
    assert got == ["9123456781", "919123456781", "", "", None, "1006950111"]


def test_region_domain(spark):
    got = one_col(spark, [" west ", "Central", "", None, "NORTH", "North-East", "Unknown"], standardize_region)
    assert got == ["West", "Unknown", "Unknown", "Unknown", "North", "Unknown", "Unknown"]


def test_numbers(spark):
    values = ["abc", "1,000", "NaN", "inf", "0", "-5", "1e3", "2.5", " 7.4e3 ", "100000000000000", "2.00005", "", None,
              "Rs 4500", "two", "-", ".5", "5."]
    got = one_col(spark, values, parse_decimal)
    expected = [None, None, None, None, Decimal("0.0000"), Decimal("-5.0000"), Decimal("1000.0000"), Decimal("2.5000"),
                Decimal("7400.0000"), None, Decimal("2.0001"), None, None, None, None, None, Decimal("0.5000"),
                Decimal("5.0000")]
    assert got == expected


def test_timestamps(spark):
    values = [
        "2025-10-01T01:00:00+05:30",
        "2025-10-01 01:00:00 +0000",
        "2025-10-01T01:00:00Z",
        "2025-07-30T13:24:12.802",
        "2025-02-30 10:00:00",
        "09:15:32",
        "01/10/2025 10:00:00",
        "",
        None,
        "2025",
    ]
    got = one_col(spark, values, parse_utc_timestamp)
    assert got == [
        dt.datetime(2025, 9, 30, 19, 30),
        dt.datetime(2025, 10, 1, 1, 0),
        dt.datetime(2025, 10, 1, 1, 0),
        dt.datetime(2025, 7, 30, 13, 24, 12, 802000),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_only_white_space_around_numbers_and_times_is_forgiven(spark):
    numbers = ["12", " 12", "12\n", " 12 ", "12\x00", "1 2", "", None]
    assert one_col(spark, numbers, parse_decimal) == [Decimal("12.0000")] * 4 + [None] * 4
    times = ["2025-01-01 10:00:00", "2025-01-01T10:00:00Z\n", "\xa02025-01-01 10:00:00 ", "2025-01-01 10:00:00\x00", "", None]
    parsed = one_col(spark, times, lambda c: F.unix_seconds(parse_utc_timestamp(c)))
    assert parsed == [1735725600] * 3 + [None] * 3
