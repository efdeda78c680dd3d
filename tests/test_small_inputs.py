"""Retail and case jobs on small hand-built inputs with odd rows, checked by hand."""

from __future__ import annotations

import datetime

import pytest

from tidewater.plans import cases, retail

RETAIL_SCHEMA = ", ".join(f"{c} string" for c in retail.RETAIL_COLUMNS)

# Invented invoice lines: dirty cells, a cancellation, a repeated line, NULL country.
LINES = [
    ("500001", "85123A", "HEART HOLDER", "6", "12/1/2023 8:26", "2.55", "17850", "United Kingdom"),
    ("500001", "85123A", "HEART HOLDER", "6", "12/1/2023 8:26", "2.55", "17850", "United Kingdom"),
    ("500002", "71053", "LANTERN", " 12", "12/1/2023 9:01", "3.39", None, "France"),
    ("C500003", "71053", "LANTERN", "-2", "1/5/2024 10:00", "3.39", "17850", "United Kingdom"),
    ("500004", "POST", "POSTAGE", "1,000", "1/5/2024 10:00", "18.00", "12583", "France"),
    ("500004", "22633", "HAND WARMER", "3", "1/5/2024 10:00", "£3.10", "12583", "France"),
    ("500005", "22633", "hand warmer", "4", "bad date", "1.25", "12583", None),
    ("500006", "M", None, "NaN", "2/29/2024 23:59", "N/A", None, "france"),
    (None, "22633", "HAND WARMER", "1", "2/1/2024 0:00", "0.5.1", None, "France"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, RETAIL_SCHEMA)


def test_revenue_by_country_by_hand(lines):
    got = [tuple(r) for r in retail.revenue_by_country(lines).collect()]
    assert got[0] == ("France", pytest.approx(40.68))
    assert got[1] == ("United Kingdom", pytest.approx(30.6 - 6.78))
    assert got[2] == (None, 5.0)
    assert got[3] == ("france", None)


def test_long_numbers_and_equal_totals(spark):
    line = lambda country, quantity, price: (None, None, None, quantity, None, price, country, country)
    rows = [line("long", "1" + "0" * 20, "0." + "0" * 19 + "5"), line("A", "23", "1.12"), line("B", "1", "25.76"), line("huge", "9" * 400, "0.00"),
            line("C", "-1", "." + "1" * 10), line("C", "1", "." + "1" * 10 + "0" * 30)]
    lines = spark.createDataFrame(rows, RETAIL_SCHEMA)
    got = {r.Country: r.revenue for r in retail.revenue_by_country(lines).collect()}
    assert got == {"long": pytest.approx(5.0), "A": 25.76, "B": 25.76, "huge": 0.0, "C": pytest.approx(0.0, abs=1e-12)}
    assert [r.CustomerID for r in retail.top_customers_by_revenue(lines).collect()][:2] == ["A", "B"]


def test_invoice_and_line_counts(lines):
    assert retail.line_count(lines).first()[0] == 9
    assert retail.cancelled_line_count(lines).first()[0] == 1
    assert retail.distinct_lines(lines).count() == 8
    inv = {r.InvoiceNo: r for r in retail.invoice_totals(lines).collect()}
    assert set(inv) == {"500001", "500002", "C500003", "500004", "500005", "500006"}
    assert inv["500001"].lines == 2 and inv["500001"].total == pytest.approx(30.6)
    assert inv["500004"].total is None and inv["500004"].customers == 1
    assert inv["C500003"].cancelled and not inv["500001"].cancelled
    rates = {r.Country: (r.invoices, r.cancelled) for r in retail.cancellation_rate_by_country(lines).collect()}
    assert rates["United Kingdom"] == (2, 1) and rates["France"] == (2, 0)


def test_month_and_customers(lines):
    months = {(r.Country, r.month): (r.revenue, r.lines) for r in retail.monthly_revenue_by_country(lines).collect()}
    assert months[("France", datetime.date(2023, 12, 1))] == (pytest.approx(40.68), 1)
    assert ("france", datetime.date(2024, 2, 1)) not in months
    assert (None, datetime.date(2024, 1, 1)) not in months
    top = retail.top_customers_by_revenue(lines).collect()
    assert [(r["rank"], r.CustomerID) for r in top] == [(1, "17850"), (2, "12583")]


def test_typed_split(lines):
    good, bad = retail.split_typed_lines(lines)
    assert good.count() + bad.count() == 9
    assert sorted(r.InvoiceNo or "" for r in bad.collect()) == ["", "500004", "500004", "500005", "500006"]
    typed = {r.StockCode: r for r in good.collect()}
    assert typed["71053"].Quantity in (12, -2)


def test_partition_count_does_not_change_results(lines):
    one = sorted(map(tuple, retail.invoice_totals(lines.repartition(1)).collect()), key=str)
    many = sorted(map(tuple, retail.invoice_totals(lines.repartition(7)).collect()), key=str)
    assert one == many


REPORTS = [
    ("A1", "Asia", "Anloia", "2020-03-01", "10", "10", None, None, "5"),
    ("A1", "Asia", "Anloia", "2020-03-02", "15.0", "5", "", None, "5"),
    ("A1", "Asia", "Anloia", "2020-03-02", "14", "5", " ", None, "5"),
    ("A1", "Asia", "Anloia", "2020-03-02", "14", "5", " ", None, "5"),
    ("A1", "Asia", "Anloia", "2020-02-30", "99", "-3", "1", None, "5"),
    ("W0", None, "World", "2020-03-02", " 7 ", "-1.0", "2.0", None, "9"),
    ("B1", "Africa", None, "2020-03-03", None, "x", None, None, None),
]


def test_case_jobs_by_hand(spark):
    reports = spark.createDataFrame(REPORTS, cases.CASE_SCHEMA)
    cov = {r.location: (r.total_cases, r.total_deaths) for r in cases.coverage_by_location(reports).collect()}
    assert cov == {"Anloia": (5, 4), "World": (1, 1), None: (0, 0)}
    latest = {r.location: tuple(r)[1:] for r in cases.latest_totals(reports).collect()}
    assert latest["Anloia"] == (15, datetime.date(2020, 3, 2), None, None)
    assert latest["World"] == (7, datetime.date(2020, 3, 2), 2, datetime.date(2020, 3, 2))
    assert latest[None] == (None, None, None, None)
    daily = {(r.continent, r.date): (r.new_cases, r.locations) for r in cases.continent_daily_new_cases(reports).collect()}
    assert daily == {("Asia", datetime.date(2020, 3, 1)): (10, 1), ("Asia", datetime.date(2020, 3, 2)): (10, 1)}
    mx = {r.location: r.max_new_cases for r in cases.max_new_cases(reports).collect()}
    assert mx == {"Anloia": 10, "World": -1, None: None}
    first = {r.location: r.first_date for r in cases.first_case_date(reports).collect()}
    assert first == {"Anloia": datetime.date(2020, 3, 1), "World": datetime.date(2020, 3, 2)}


def test_partition_replay_options(spark):
    from tidewater.sources.topics import kafka_replay_options, replay_partition

    opts = kafka_replay_options("furniture_orders", 2, 10)
    assert opts == {"assign": '{"furniture_orders":[2]}', "startingOffsets": '{"furniture_orders":{"2":10}}'}
    msgs = spark.createDataFrame([(p, o) for p in range(3) for o in (5, 10, 15)], "partition int, offset bigint")
    assert sorted(r.offset for r in replay_partition(msgs, 2, 10).collect()) == [10, 15]
