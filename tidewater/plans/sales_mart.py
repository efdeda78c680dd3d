"""Daily load of the order topic into a warehouse table of sales.

Two tables work together.  ``order_ledger`` has every order that was counted, once;
``order_sales`` has one row per order date and furniture type.  A load takes in one day of
messages.  Orders that the ledger lacks are appended to it, and the sales of the order
dates that the day touches are computed from the ledger again, distinct customers
included.  Only dates whose rows differ are replaced.

So a load can break off anywhere and run again: orders are never counted twice, and
sales that are behind the ledger catch up.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.orders import ORDER_REDELIVERY_DEDUP_SQL, redelivery_dedup, topic_path
from tidewater.session import shared_root
from tidewater.sources.topics import read_stored_topic
from tidewater.sources.warehouse import Warehouse, scratch_warehouse
from tidewater.streaming.topics import TIMESTAMP_SECONDS

LEDGER, SALES = "order_ledger", "order_sales"


def load_day(messages: DataFrame, day: datetime.date, warehouse: Warehouse) -> None:
    """Take in the messages of one UTC day; days are loaded in ascending order.

    Of several messages of an order the first in log order counts.  Loading a day again
    leaves the sales as they are, files included.
    """
    shared_root(messages.sparkSession)
    begin = F.expr(f"TIMESTAMP '{day} 00:00:00Z'")
    orders = redelivery_dedup(messages.where((F.col("timestamp") >= begin) & (F.col("timestamp") < begin + F.expr("INTERVAL 1 DAY")))).select(
        "order_id", "customer_id", "furniture", "price",
        F.when(F.col("ts").between(*TIMESTAMP_SECONDS), F.to_date(F.timestamp_seconds("ts"))).alias("order_date")).checkpoint()
    counted = orders
    if warehouse.exists(LEDGER):
        counted = orders.join(warehouse.read(LEDGER).select("order_id"), "order_id", "left_anti")
    warehouse.append(counted, LEDGER, partition_by=["order_date"])

    ledger = warehouse.read(LEDGER)
    # Equality leaves out partitions of other dates; orders without a date are few.
    touched = ledger.join(orders.select("order_date").distinct(), "order_date", "left_semi").unionByName(ledger.where("order_date is null"))
    sales = touched.groupBy("order_date", "furniture").agg(
        F.count("*").alias("orders"), F.sum("price").alias("revenue"), F.count_distinct("customer_id").alias("customers")).checkpoint()
    if warehouse.exists(SALES):
        changed = sales.subtract(warehouse.read(SALES).select(*sales.columns)).select(F.col("order_date").alias("changed")).distinct()
        sales = sales.join(changed, F.col("order_date").eqNullSafe(F.col("changed")), "left_semi").checkpoint()
        if sales.isEmpty():
            return
    warehouse.replace_partitions(sales, SALES, ["order_date"])


def load_all_days(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load every day that the messages cover, one after the other; return the sales."""
    days = [row.day for row in messages.select(F.to_date("timestamp").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        load_day(messages, day, warehouse)
    columns = ["order_date", "furniture", "orders", "revenue", "customers"]
    if not days:
        return messages.sparkSession.createDataFrame([], "order_date date, furniture string, orders bigint, revenue bigint, customers bigint")
    return warehouse.read(SALES).select(*columns)


def run_order_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    return load_all_days(read_stored_topic(spark, topic_path(folder)), scratch_warehouse(spark, "order-sales"))


ORDER_SALES_MART_SQL = f"""
SELECT CASE WHEN ts BETWEEN {TIMESTAMP_SECONDS[0]} AND {TIMESTAMP_SECONDS[1]} THEN CAST(make_timestamp(ts * 1000000) AS DATE) END AS order_date,
       furniture, COUNT(*) AS orders, CAST(SUM(price) AS BIGINT) AS revenue, COUNT(DISTINCT customer_id) AS customers
FROM ({ORDER_REDELIVERY_DEDUP_SQL}) GROUP BY ALL
"""
