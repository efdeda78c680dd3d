"""Strict text-to-number and text-to-date conversions."""

from __future__ import annotations

import datetime
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import text

EDGE = " \t\n\x0b\f\r"


def python_integer(s):
    if s is None:
        return None
    t = s.strip(EDGE)
    if re.fullmatch(r"[+-]?[0-9]+", t) is None:
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def python_decimal(s):
    if s is None:
        return None
    t = s.strip(EDGE)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) is None:
        return None
    return Decimal(t)


CELLS = ["12", " 12", "12 ", "\t-3\n", "+7", "1,000", "1.5", "NaN", "N/A", "", "  ", None, "abc",
         "twelve", "-", "0.5.1", "£3.10", "1,25", ".5", "5.", "-0.25", "99999999999", "0012"]


def test_integer_and_decimal_cells(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "c string")
    rows = df.select("c", text.integer_text("c", "int").alias("i"),
                     text.decimal_text("c", "decimal(18,6)").alias("d")).collect()
    for r in rows:
        assert r.i == python_integer(r.c), r
        want = python_decimal(r.c)
        assert (r.d is None) == (want is None), r
        if want is not None:
            assert r.d == want, r


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-. ,\tabN", max_size=8)),
                min_size=1, max_size=40))
def test_integer_text_matches_reference(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    for r in df.select("c", text.integer_text("c", "int").alias("i")).collect():
        assert r.i == python_integer(r.c)


def test_counts_and_dates(spark):
    rows = [("209225.0", "2020-03-05", "3/7/2023 9:05"), ("-4", "2020-02-30", "12/31/2024 23:59"),
            (" 17 ", "2020-1-5", "13/1/2023 9:05"), ("1.5", None, "3/7/23 9:05"), (None, "x", None),
            ("-3.0", "2021-12-01", "03/07/2023 09:05")]
    df = spark.createDataFrame(rows, "n string, d string, t string")
    out = df.select(text.count_text("n").alias("c"), text.count_text("n", signed=True).alias("s"),
                    text.iso_date("d").alias("d"), text.us_datetime("t").alias("t")).collect()
    assert [r.c for r in out] == [209225, None, 17, None, None, None]
    assert [r.s for r in out] == [209225, -4, 17, None, None, -3]
    assert [r.d for r in out] == [datetime.date(2020, 3, 5), None, None, None, None, datetime.date(2021, 12, 1)]
    assert [r.t for r in out] == [datetime.datetime(2023, 3, 7, 9, 5), datetime.datetime(2024, 12, 31, 23, 59),
                                  None, None, None, datetime.datetime(2023, 3, 7, 9, 5)]


def test_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t",), ("x",)], "c string")
    assert [r[0] for r in df.select(text.is_blank(F.col("c"))).collect()] == [True, True, True, False]
