"""Every batch job against the SQL statement that states its result, on sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import TABLES, as_bag
from tidewater.plans import  customers, employee_table, orders, retail, shop, streams, words


@pytest.fixture(scope="module")
def odd(data_root):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_live_average_price_matches_statement(spark, tables, duck_tables):
    got = [tuple(r) for r in streams.run_live_average_price(spark, tables).collect()]
    assert as_bag(got) == as_bag(duck_tables.execute(orders.LIVE_AVERAGE_PRICE_SQL).fetchall())


def test_revenue_order_is_descending(spark, tables):
    revenue = [r.revenue for r in retail.run_revenue_by_country(spark, tables).collect()]
    present = [v for v in revenue if v is not None]
    assert present == sorted(present, reverse=True)
    assert revenue[len(present):] == [None] * (len(revenue) - len(present))


def test_customers_by_name_global_order(spark, tables, duck_tables):
    got = [tuple(r) for r in shop.run_customers_by_name(spark, tables).collect()]
    assert got == duck_tables.execute(shop.CUSTOMERS_BY_NAME_SQL).fetchall()


def test_approx_distinct_customers_within_bound(spark, tables, duck_tables):
    row = retail.run_approx_distinct_customers(spark, tables).first()
    exact = duck_tables.execute("SELECT COUNT(DISTINCT CustomerID) FROM retail_lines").fetchone()[0]
    assert row.exact_customers == exact
    assert abs(row.approx_customers - exact) <= 0.05 * exact and row.within_bound


def test_retail_month_partitions(spark, tables, duck_tables):
    back = retail.run_retail_lines_to_parquet(spark, tables)
    assert as_bag([tuple(r) for r in back.collect()]) == as_bag(duck_tables.execute(retail.RETAIL_LINES_TO_PARQUET_SQL).fetchall())
    one = back.where("year = '2024' AND month = '02'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert one.count() > 0
