"""Different customers in any range of months, from one small summary for each month.

Distinct counts don't add up over months, and counting every range anew reads all lines
each time.  A HyperLogLog sketch of a month's customers has a fixed size, takes in further lines at any time,
and merges with others without counting a customer twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.plans import read_table
from tidewater.session import shared_root
from tidewater.sources.warehouse import Warehouse, scratch_warehouse

SKETCHES = "customer_sketches"
#: 2^14 counters give a standard error of 0.8 per cent.
COUNTER_BITS = 14


def add_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Take lines into the summaries of their months; the other months' stay as they are.

    Lines without a customer or a readable date are left out.  Lines that are added again
    change nothing.
    """
    shared_root(lines.sparkSession)
    month = F.trunc(F.to_date(text.us_datetime("InvoiceDate")), "month")
    new = lines.select(month.alias("month"), "CustomerID").where("month is not null AND CustomerID is not null").groupBy("month").agg(
        F.hll_sketch_agg("CustomerID", F.lit(COUNTER_BITS)).alias("sketch")).checkpoint()
    if warehouse.exists(SKETCHES):
        stored = warehouse.read(SKETCHES).select("month", "sketch").join(new.select("month"), "month", "left_semi")
        new = new.unionByName(stored).groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch")).checkpoint()
    warehouse.replace_partitions(new, SKETCHES, ["month"])


def customers_by_period(warehouse: Warehouse) -> DataFrame:
    """Estimated customers from each month to each later one: (from_month, to_month, customers)."""
    months = warehouse.read(SKETCHES).select("month", "sketch")
    first, last = months.select(F.col("month").alias("from_month")), months.select(F.col("month").alias("to_month"))
    ranges = first.join(last, F.col("from_month") <= F.col("to_month"))
    return ranges.join(months, F.col("month").between(F.col("from_month"), F.col("to_month"))).groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"))


def run_distinct_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = scratch_warehouse(spark, "customer-periods")
    add_lines(read_table(spark, folder, "retail_lines"), warehouse)
    return customers_by_period(warehouse)
