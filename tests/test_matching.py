"""Rows matched by time: readings of two devices, and returned units with their purchases."""

from __future__ import annotations

import random
from collections import Counter

from tests.conftest import as_bag
from tidewater.plans import activity, returns
from tidewater.streaming.runner import session_settings


def test_devices_are_aligned_across_ranges_of_a_busy_user(spark):
    rng = random.Random(8)
    # One device falls silent for long, so that whole ranges have no other; many readings share a time.
    rows = {(user, device, rng.choice((None, 1, 2, 3)), at) for user, n in (("busy", 300), ("b", 6), (None, 2)) for at in (rng.randrange(n // 2) for _ in range(n))
            for device in [rng.choice(("phone", "watch", "Watch")) if at < 20 or at > 130 else "phone"]}
    readings = [(*r, float(k), None, float("nan") if k % 5 == 0 else -1.0) for k, r in enumerate(sorted(rows, key=str))]
    low = lambda index: -1 if index is None else index
    expected = []
    for user, device, index, at, *axes in readings:
        if user is not None:
            earlier = [r for r in readings if r[0] == user and r[1] != device and r[3] < at]
            best = max(earlier, key=lambda r: (r[3], low(r[2]), r[1]), default=(None,) * 7)
            expected.append((user, device, index, at, *axes, *best[1:]))
    copies = readings + [(*r[:4], None, None, r[6]) for r in readings[::3]] + [("busy", None, 1, 5, 0.0, 0.0, 0.0), ("busy", "phone", 1, None, 0.0, 0.0, 0.0)]
    rng.shuffle(copies)
    df = spark.createDataFrame(copies, "User string, Device string, Index bigint, Creation_Time bigint, x double, y double, z double")
    for merge in ("true", "false"):
        with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge}):
            assert as_bag(activity.align_devices(df).collect()) == as_bag(expected)
    assert activity.align_devices(df.limit(0)).count() == 0


def latest_purchases(lines):
    """Every unit by itself: (customer, product, purchased, returned) -> units."""
    found, bought = Counter(), {}
    for customer, product, at, quantity in sorted(lines, key=lambda r: (*r[:3], r[3] < 0)):
        kept = bought.setdefault((customer, product), [])
        kept.extend([at] * quantity)
        for _ in range(-quantity):
            found[customer, product, kept.pop() if kept else None, at] += 1
    return found


def test_returned_units_belong_to_the_latest_purchase(spark):
    rng = random.Random(9)
    lines, counted = [], []
    for _ in range(400):
        customer, product, minute, quantity = rng.choice("aaab"), rng.choice("xy"), rng.randrange(60), rng.choice((-7, -2, -1, 1, 2, 3, 9))
        lines.append(("C1" if quantity < 0 else "1", product, f" {quantity} ", f"3/7/2023 9:{minute:02}", customer))
        counted.append((customer, product, minute, quantity))
    # None of these counts.
    lines += [("1", "x", "-5", "3/7/2023 9:00", "a"), ("C1", "x", "5", "3/7/2023 9:00", "a"), ("C1", "x", "-5", "?", "a"), ("C1", "x", "1.5", "3/7/2023 9:00", "a"),
              ("C1", "x", "-5", "3/7/2023 9:00", None), ("C1", None, "-5", "3/7/2023 9:00", "a"), (None, "x", "-5", "3/7/2023 9:00", "a")]
    df = spark.createDataFrame(lines, "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, CustomerID string")
    got = {(r.CustomerID, r.StockCode, r.purchased_at and r.purchased_at.minute, r.returned_at.minute): r.units for r in returns.match_returns(df).collect()}
    assert got == latest_purchases(counted)
    assert returns.match_returns(df.limit(0)).count() == 0


def test_returns_of_the_whole_table(spark, tables, duck_tables):
    lines = duck_tables.execute("""
        SELECT CustomerID, StockCode, epoch(sold)::BIGINT, q FROM (
            SELECT *, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS sold, TRY_CAST(CASE WHEN regexp_matches(trim(Quantity), '^[+-]?[0-9]+$') THEN trim(Quantity) END AS INT) AS q
            FROM retail_lines WHERE InvoiceNo IS NOT NULL AND CustomerID IS NOT NULL AND StockCode IS NOT NULL)
        WHERE sold IS NOT NULL AND (q > 0 AND NOT starts_with(InvoiceNo, 'C') OR q < 0 AND starts_with(InvoiceNo, 'C'))""").fetchall()
    rows = returns.run_retail_returns_matched(spark, tables).selectExpr(
        "CustomerID", "StockCode", "unix_seconds(purchased_at)", "unix_seconds(returned_at)", "units").collect()
    assert len(rows) > 10 and {tuple(r)[:4]: r.units for r in rows} == latest_purchases(lines)
