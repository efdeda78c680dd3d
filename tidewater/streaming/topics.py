"""Streaming queries over topics: decoded streams, keyed tables, changelogs.

Input is any streaming DataFrame of topic rows (Kafka source or a stored
topic folder).  Keyed tables run in update mode; every micro-batch's
updated rows are kept as a changelog folder per batch id, and the current
table is the newest entry per key (:func:`tidewater.streaming.runner.snapshot`).
All keyed state (per employee, department, furniture type or customer)
grows with the number of distinct keys, as these tables require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.payloads import decode_employees, decode_orders
from tidewater.plans.employees import LOG_ORDER, latest_value_aggregates
from tidewater.streaming.runner import (BATCH_COLUMN, drain, per_batch_folders, read_batches,
                                        read_latest_batch, read_output, session_settings, snapshot, state_settings,
                                        to_batch_folders, to_files)


#: Epoch seconds of the first and the last second that a timestamp can hold.
TIMESTAMP_SECONDS = (-62135596800, 253402300799)


# ---------------------------------------------------------------- orders

def average_price(messages: DataFrame) -> DataFrame:
    """Running mean price per furniture type as sent (NULL is a group)."""
    return decode_orders(messages, keep=()).groupBy("furniture").agg(F.avg("price").alias("avg_price"))


def running_orders_per_customer(messages: DataFrame) -> DataFrame:
    """Running number of orders per customer id (NULL is a group)."""
    return decode_orders(messages, keep=()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))


def hourly_revenue(messages: DataFrame) -> DataFrame:
    """Orders and revenue per hour of order time ``ts`` (epoch seconds, UTC).

    No watermark: every message counts however late it arrives, so window
    state is kept for the life of the query.  A ``ts`` outside the years 1 to
    9999, such as one in nanoseconds, has no hour and is left out.
    """
    dec = decode_orders(messages, keep=()).where(F.col("ts").between(*TIMESTAMP_SECONDS) & F.col("price").isNotNull())
    timed = dec.withColumn("event_time", F.timestamp_seconds("ts"))
    return (timed.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "orders", "revenue"))


def low_latency_decode(messages: DataFrame) -> DataFrame:
    """Stateless decoding, one row per message: a pure projection, so it also
    runs under the continuous trigger."""
    return decode_orders(messages, barrier=False)


def start_continuous(decoded: DataFrame, checkpoint: str, interval: str = "1 second",
                     servers: str | None = None, topic: str | None = None, query_name: str | None = None):
    """Start a stateless decoded stream with the continuous trigger.

    With ``servers`` the rows are published to Kafka as keyed JSON (the
    production path); otherwise they go to an in-memory table named
    ``query_name``, meant for checking small samples only.
    """
    if servers:
        out = decoded.select(F.col("order_id").cast("binary").alias("key"),
                             F.to_json(F.struct(*decoded.columns)).alias("value"))
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("topic", topic))
    else:
        writer = decoded.writeStream.format("memory").queryName(query_name or "decoded_orders")
    return writer.option("checkpointLocation", checkpoint).trigger(continuous=interval).start()


def run_live_average_price(stream: DataFrame, out: str, checkpoint: str, interval: str = "10 seconds"):
    """Emit changed averages every ``interval``; return (current table, per-trigger updates)."""
    prices = average_price(stream)
    with session_settings(stream.sparkSession, state_settings(stream.sparkSession)):
        drain(to_batch_folders(prices, out, "update"), checkpoint, processing_time=interval)
    updates = read_batches(stream.sparkSession, out, prices.schema)
    return snapshot(updates, ["furniture"]), updates


# ---------------------------------------------------------------- employees

def typed_stream(messages: DataFrame) -> DataFrame:
    """One decoded row per employee message with partition and offset."""
    return decode_employees(messages)


def latest_by_offset(messages: DataFrame) -> DataFrame:
    """Keyed table: each employee's latest non-NULL value per field, in log order."""
    dec = decode_employees(messages, keep=LOG_ORDER).where(F.col("emp_id").isNotNull())
    return dec.groupBy("emp_id").agg(*latest_value_aggregates())


def department_mean_salary(messages: DataFrame) -> DataFrame:
    """Maintained mean salary per department over every message."""
    dec = decode_employees(messages, keep=()).where(F.col("department").isNotNull())
    return dec.groupBy("department").agg(F.avg("salary").alias("avg_salary"))


def maintain(table: DataFrame, keys: list[str], changelog: str, checkpoint: str,
             processing_time: str | None = None) -> DataFrame:
    """Run an update-mode keyed table into a changelog; return its current snapshot."""
    with session_settings(table.sparkSession, state_settings(table.sparkSession)):
        drain(to_batch_folders(table, changelog, "update"), checkpoint, processing_time=processing_time)
    return snapshot(read_batches(table.sparkSession, changelog, table.schema), keys)


def run_appended(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    drain(to_files(stream, out), checkpoint)
    return read_output(stream.sparkSession, out, stream.schema)


def run_complete(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    with session_settings(stream.sparkSession, state_settings(stream.sparkSession)):
        drain(to_batch_folders(stream, out, "complete"), checkpoint)
    return read_latest_batch(stream.sparkSession, out, stream.schema)


def read_snapshot(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """Pull query: the current keyed table from a written changelog."""
    return snapshot(read_batches(spark, changelog), keys)


def drop_redeliveries(messages: DataFrame, max_delay: str = "10 minutes") -> DataFrame:
    """Streaming: orders with redelivered copies removed, state bounded by a watermark.

    A copy arriving within ``max_delay`` (by record timestamp) of the
    newest record seen is dropped; the remembered order ids are evicted once
    the watermark passes them.  Within one micro-batch the surviving copy is
    any one of them; the batch job ``plans.orders.redelivery_dedup`` picks the
    first in log order exactly.
    """
    dec = decode_orders(messages, keep=("timestamp", "partition", "offset")).where(F.col("order_id").isNotNull())
    return dec.withWatermark("timestamp", max_delay).dropDuplicatesWithinWatermark(["order_id"])


def first_copies(messages: DataFrame) -> DataFrame:
    """Keyed table: each order id's first message in log order, redeliveries removed.

    ``min(struct(timestamp, partition, offset, ...))`` per order id is exact
    whichever micro-batch a copy arrives in; maintained in update mode, its
    snapshot is the de-duplicated order stream.  State holds one row per
    order id (use :func:`drop_redeliveries` when a bounded redelivery delay
    allows evicting it).
    """
    from tidewater.plans.orders import ORDER_COLUMNS

    rest = [c for c in ORDER_COLUMNS if c != "order_id"]
    dec = decode_orders(messages, keep=("timestamp", "partition", "offset")).where(F.col("order_id").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset", *rest)).alias("m")
    return dec.groupBy("order_id").agg(first).select("order_id", "m.partition", "m.offset",
                                                       *[F.col(f"m.{c}").alias(c) for c in rest])


CHANGE_SCHEMA = "src_partition int, src_offset bigint, department string, avg_salary double"


def _totals_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    """The per-department totals stored by the newest batch before ``batch_id``."""
    from pyspark.errors import AnalysisException

    try:
        stored = read_batches(spark, state)
    except AnalysisException:
        return None
    newest = stored.where(F.col(BATCH_COLUMN) < F.lit(batch_id)).agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is None:
        return None
    return stored.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def export_salary_changes(messages: DataFrame, changelog: str, state: str, checkpoint: str,
                          publish=None, processing_time: str | None = None, order: list[str] = LOG_ORDER) -> DataFrame:
    """Stream the department mean salary after every message, batch by batch, in the JVM.

    For each micro-batch: decode, continue the running means from the
    per-department totals stored by the batch before (a small state table,
    one row per department), write the batch's changes to the changelog
    (an atomic per-batch folder), hand them to ``publish``, and store the new
    totals.  A replayed batch reads the totals stored before it, so it
    reproduces the same changes.  Messages count when they arrive: those of one batch
    in ``order``, and none is late.  The means follow the log if batches arrive in log order.
    Returns the changelog read back.
    """
    from tidewater.operators.running import running_mean

    spark = messages.sparkSession
    write_changes, write_totals = per_batch_folders(changelog), per_batch_folders(state)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = (decode_employees(batch, keep=LOG_ORDER).where(F.col("department").isNotNull())
                .select(*LOG_ORDER, "department", "salary"))
        start = _totals_before(spark, state, batch_id)
        changes = (running_mean(rows, "department", "salary", order, name="avg_salary", start=start)
                   .select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                           "department", "avg_salary"))
        write_changes(changes, batch_id)
        if publish is not None:
            publish(read_output(spark, f"{changelog}/{BATCH_COLUMN}={batch_id}", StructType.fromDDL(CHANGE_SCHEMA)))
        totals = rows.groupBy("department").agg(F.sum("salary").alias("s"), F.count("salary").alias("c"))
        if start is not None:
            totals = totals.join(start, "department", "full")
        else:
            totals = totals.withColumn("start_sum", F.lit(None).cast("bigint")).withColumn(
                "start_count", F.lit(None).cast("bigint"))
        write_totals(totals.select(
            "department",
            (F.coalesce("start_sum", F.lit(0)) + F.coalesce("s", F.lit(0))).cast("bigint").alias("start_sum"),
            (F.coalesce("start_count", F.lit(0)) + F.coalesce("c", F.lit(0))).cast("bigint").alias("start_count")),
            batch_id)

    drain(messages.writeStream.foreachBatch(process), checkpoint, processing_time=processing_time)
    return read_batches(spark, changelog, StructType.fromDDL(CHANGE_SCHEMA))
