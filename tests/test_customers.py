"""Customer analyses on a few lines with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from tidewater.plans import customers
from tidewater.plans.retail import RETAIL_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in RETAIL_COLUMNS)


def lines(spark, *rows):
    """Lines from (invoice, stock code, quantity, date, price, customer)."""
    return spark.createDataFrame([(i, s, None, q, d, p, c, "X") for i, s, q, d, p, c in rows], SCHEMA)


def test_segments_score_ties_alike_and_compare_exact_values(spark):
    got = customers.customer_segments(lines(
        spark, ("1", "a", "1", "1/1/2024 9:00", "0.1", "p"), ("2", "a", "1", "1/3/2024 9:00", "0.2", "p"),
        ("3", "a", "3", "1/3/2024 9:00", "0.1", "q"), ("C4", "a", "-1", "1/9/2024 9:00", "5", "r"), ("5", "a", "x", "1/2/2024 9:00", "1", "r"),
        ("C6", "a", "1", "1/2/2024 9:00", "1", "only cancelled"))).collect()
    assert {r.CustomerID: (r.recency_days, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score) for r in got} == {
        "p": (0, 2, 0.3, 2, 4, 2), "q": (0, 1, 0.3, 2, 1, 2), "r": (1, 1, -5.0, 1, 1, 1)}


def test_retention_counts_customers_once_a_month(spark):
    day = "{}/5/2024 9:00".format
    got = customers.cohort_retention(lines(
        spark, ("1", "a", "1", day(1), "1", "p"), ("2", "a", "1", day(3), "1", "p"), ("3", "a", "1", day(3), "1", "p"),
        ("4", "a", "1", day(1), "1", "q"), ("C5", "a", "1", day(2), "1", "q"), (None, "a", "1", day(2), "1", "q"))).collect()
    january = dt.date(2024, 1, 1)
    assert sorted(map(tuple, got)) == [(january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5)]


def test_affinity_keeps_pairs_at_the_exact_support(spark):
    rows = [(str(i), code, None, None, None, None) for i in range(4) for code in ("a", "b" if i < 2 else "c", "a")]
    got = customers.product_affinity(lines(spark, *rows, ("C9", "b", *[None] * 4), ("8", None, *[None] * 4)), min_support=0.5).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 2, 0.5, 0.5, 1.0), ("a", "c", 2, 0.5, 0.5, 1.0),
                                       ("b", "a", 2, 0.5, 1.0, 1.0), ("c", "a", 2, 0.5, 1.0, 1.0)]


def test_no_lines_give_no_rows(spark):
    for job in (customers.customer_segments, customers.cohort_retention, customers.product_affinity):
        assert job(lines(spark).limit(0)).count() == 0
