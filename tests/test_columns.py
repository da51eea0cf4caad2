"""Unit cases for the per-cell parsers, rounding and formatting."""

from __future__ import annotations

import datetime as dt

import pytest

from fareband.functions import columns as C


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize("text,rank,total", [
    ("12/140", 12, 140), ("#3/50 ad", 3, 50), ("5/", 5, None), ("x", None, None), (None, None, None),
])
def test_rank_parsers(spark, text, rank, total):
    assert one(spark, C.srp_rank, text) == rank
    assert one(spark, lambda c: C.rank_and_total(c)[1], text) == total


@pytest.mark.parametrize("text,minutes,strict", [
    ("09:55", 595, 595), ("9:55:30", 595, None), ("25:70", 1570, 1570), ("9", None, None),
    ("9:55 PM", None, None), (None, None, None), ("09:55:00", 595, None), ("24:10", 1450, 1450),
])
def test_departure_minutes(spark, text, minutes, strict):
    assert one(spark, C.departure_minutes, text) == minutes
    assert one(spark, lambda c: C.departure_minutes(c, strict=True), text) == strict


@pytest.mark.parametrize("text,expected", [
    ("1", True), ("1.0", True), (" 1.0", True), ("0", False), ("2", False), ("yes", False),
    ("1d", False), (None, False), ("0.0", False),
])
def test_is_true(spark, text, expected):
    assert one(spark, C.is_true, text) is expected


@pytest.mark.parametrize("text,expected", [
    ("12.5", 12.5), ("1,200", None), ("NaN", None), ("", None), ("1d", None),
])
def test_number_from_text(spark, text, expected):
    assert one(spark, C.number_from_text, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1,473.55", 1473.55), ("₹366.36", None), ("NA", None), ("-", None), (" 12 ", 12.0),
])
def test_feed_number(spark, text, expected):
    assert one(spark, C.feed_number, text) == expected


@pytest.mark.parametrize("total,available,expected", [
    (40.0, 8.0, 0.8), (40.0, 50.0, -0.25), (0.0, 0.0, None), (0.0, 5.0, float("-inf")),
])
def test_load_factor(spark, total, available, expected):
    df = spark.createDataFrame([(total, available)], "t double, a double")
    assert df.select(C.load_factor("t", "a").alias("r")).first()["r"] == expected


@pytest.mark.parametrize("text,expected", [
    ("46106", dt.date(2026, 3, 25)), ("2026-03-25", dt.date(2026, 3, 25)),
    ("2026-03-25 00:00:00", dt.date(2026, 3, 25)), ("2026-02-30", None), ("TBD", None), ("", None),
])
def test_date_from_text(spark, text, expected):
    assert one(spark, C.date_from_text, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1029", 1029), ("1029.0", 1029), (" 1029 ", 1029), ("RT-1029", None), ("1029.5", None),
])
def test_route_from_text(spark, text, expected):
    assert one(spark, C.route_from_text, text) == expected


def test_rounding_and_formatting(spark):
    assert one(spark, lambda c: C.round_half_even(c, 2), 1.015, "double") == 1.01
    assert one(spark, lambda c: C.round_exact(c, 3), 0.0125, "double") == 0.013
    assert one(spark, lambda c: C.format_fixed(c, 0), 516.5, "double") == "516"
    assert one(spark, lambda c: C.format_fixed(c, 1), float("inf"), "double") == "inf"
    assert one(spark, C.display_date, dt.date(2026, 3, 25), "date") == "25 Mar 2026"


def test_match_form_ignores_case_and_spacing(spark):
    # A no-break space counts as white space.
    assert one(spark, C.match_form, "  Orvanta  EXPRESS ") == "orvanta express"
