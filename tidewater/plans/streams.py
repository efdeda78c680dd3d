"""Stream jobs over stored topics: each runs its query to the end of the input.

A stored topic file is consumed as a file stream (one micro-batch per
file); on a Kafka deployment the same query functions take
``sources.topics.stream_kafka`` input instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_path
from tidewater.sources.topics import stream_stored_topic
from tidewater.streaming import topics as st
from tidewater.streaming.percentiles import run_live_percentiles


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return stream_stored_topic(spark, f"{folder.rstrip('/')}/order_messages.parquet")


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    return stream_stored_topic(spark, f"{folder.rstrip('/')}/employee_messages.parquet")


def run_live_average_price(spark: SparkSession, folder: str) -> DataFrame:
    return st.run_live_average_price(_orders(spark, folder), *_paths(spark, "live-average-price"))[0]


def run_live_average_price_updates(spark: SparkSession, folder: str) -> DataFrame:
    return st.run_live_average_price(_orders(spark, folder), *_paths(spark, "live-average-price"))[1]


def run_live_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    base = fresh_path(spark, "price-percentiles")
    return run_live_percentiles(_orders(spark, folder), f"{base}/out", f"{base}/memory", f"{base}/checkpoint")


def run_order_decode_low_latency(spark: SparkSession, folder: str) -> DataFrame:
    return st.run_appended(st.low_latency_decode(_orders(spark, folder)), *_paths(spark, "orders-decoded"))


def run_order_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return st.run_complete(st.hourly_revenue(_orders(spark, folder)), *_paths(spark, "hourly-revenue"))


def run_order_running_count_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return st.run_complete(st.running_orders_per_customer(_orders(spark, folder)),
                           *_paths(spark, "orders-per-customer"))


def run_employee_typed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return st.run_appended(st.typed_stream(_employees(spark, folder)), *_paths(spark, "employees-typed"))


def run_employee_latest_by_offset(spark: SparkSession, folder: str) -> DataFrame:
    changelog, checkpoint = _paths(spark, "employee-latest")
    return st.maintain(st.latest_by_offset(_employees(spark, folder)), ["emp_id"], changelog, checkpoint)


def run_employee_snapshot_from_changelog(spark: SparkSession, folder: str) -> DataFrame:
    changelog, checkpoint = _paths(spark, "employee-latest")
    st.maintain(st.latest_by_offset(_employees(spark, folder)), ["emp_id"], changelog, checkpoint)
    return st.read_snapshot(spark, changelog, ["emp_id"])


def run_department_avg_salary(spark: SparkSession, folder: str) -> DataFrame:
    changelog, checkpoint = _paths(spark, "department-salary")
    return st.maintain(st.department_mean_salary(_employees(spark, folder)), ["department"],
                       changelog, checkpoint)
