"""Column functions against single values and against Python's own rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placetally.functions import (
    clean_county_name,
    parse_date_labels,
    parse_iso_date,
    strip_label,
    title_case,
    whole_number,
    zero_pad,
)
from placetally.functions.dates import parse_header


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [("1001", "01001"), ("123456", "123456"), ("-12", "-0012"), ("", "00000"),
                                            ("+7", "+0007"), (None, None)])
def test_zero_pad(spark, value, expected):
    assert one(spark, lambda c: zero_pad(c, 5), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("Miami-Dade County", "Miami-Dade"),
    ("DeKalb County", "Dekalb"),
    ("Doña Ana County", "Doña Ana"),
    ("Old Parish County", "Old Parish"),
    ("Baltimore city", "Baltimore City"),
    ("lake county", "Lake County"),
    ("O'Brien County", "O'Brien"),
    ("St. Mary's Parish", "St. Mary'S"),
    ("  Acadia   Parish", "Acadia"),
    ("Kenai  Borough ", "Kenai  Borough"),
    (None, None),
])
def test_clean_county_name(spark, value, expected):
    assert one(spark, clean_county_name, value) == expected


def test_strip_label(spark):
    assert one(spark, lambda c: strip_label(c, "Region"), "NEW ENGLAND") == "New England"
    assert one(spark, lambda c: strip_label(c, "Division"), "  east sorsortam Division") == "East Sorsortam"
    assert one(spark, lambda c: strip_label(c, "Region"), "Rilcal-norhur Region ") == "Rilcal-Norhur"


@pytest.mark.parametrize("value,expected", [("3", 3), ("-2", -2), ("3.0", 3), ("3.5", None), ("many", None),
                                            ("", None), (" 3", None), ("99999999999999999999", None)])
def test_whole_number(spark, value, expected):
    assert one(spark, whole_number, value) == expected


@pytest.mark.parametrize("value,expected", [("2020-02-01", dt.date(2020, 2, 1)), ("2020-02-30", None),
                                            ("2020-13-01", None), ("2020-2-01", None), (" 2020-02-01", None)])
def test_parse_iso_date(spark, value, expected):
    assert one(spark, parse_iso_date, value) == expected


@pytest.mark.parametrize("header,expected", [
    ("d_3_1_20", dt.date(2020, 3, 1)), ("d_12_31_23", dt.date(2023, 12, 31)), ("d_2_30_20", None),
    ("d_13_1_20", None), ("Total", None), ("1/22/20", dt.date(2020, 1, 22)), ("1/22/2020", dt.date(2020, 1, 22)),
    ("2020-1-22", dt.date(2020, 1, 22)), ("d_1_22_2020", None),
])
def test_date_headers_in_spark_and_on_the_driver(spark, header, expected):
    assert one(spark, parse_date_labels, header) == expected
    assert parse_header(header) == expected


SAFE_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÀÉÎÕÜ"


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=SAFE_LETTERS + " '-.,0123456789", max_size=30))
def test_title_case_matches_python(spark, text):
    assert one(spark, title_case, text) == text.title()


@settings(max_examples=60, deadline=None)
@given(st.from_regex(r"[+-]?[0-9]{0,8}", fullmatch=True), st.integers(min_value=1, max_value=8))
def test_zero_pad_matches_zfill(spark, text, width):
    assert one(spark, lambda c: zero_pad(c, width), text) == text.zfill(width)
