"""Remove order messages that are delivered again within a bounded delay.

Producers send an order again soon after the first time or not at all.  So the stream
remembers an order id only for the delay after the message that it kept, and its memory follows
the rate of orders, not their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.payloads import ORDER_FIELDS, decode_orders
from tidewater.session import shared_root
from tidewater.streaming.carried import CarriedTable
from tidewater.streaming.runner import BATCH_COLUMN, drain, per_batch_folders, read_batches

KEPT_SCHEMA = "partition int, offset bigint, timestamp timestamp, " + ", ".join(f"{n} {t}" for n, t in ORDER_FIELDS)
REMEMBERED_SCHEMA = "order_id string, kept_at bigint"


def without_redeliveries(orders: DataFrame, remembered: DataFrame, delay_seconds: int) -> DataFrame:
    """Decoded order messages that are no redelivery, in the columns of ``KEPT_SCHEMA``.

    The messages of an order id are judged in log order.  One is dropped if it comes at most
    the delay after the last one kept, whose time in microseconds ``remembered`` has
    for earlier batches.  Dropped messages don't prolong the delay.
    """
    columns = ["timestamp", "partition", "offset", *(n for n, _ in ORDER_FIELDS if n != "order_id")]
    copies = orders.where("order_id is not null").groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("copies")).join(remembered, "order_id", "left")

    def judge(seen, message):
        at = F.unix_micros(message["timestamp"])
        dropped = at <= seen["last"] + delay_seconds * 1_000_000
        return F.when(dropped, seen).otherwise(F.struct(at.alias("last"), F.concat(seen["kept"], F.array(message)).alias("kept")))

    start = F.struct(F.col("kept_at").alias("last"), F.slice("copies", 1, 0).alias("kept"))
    kept = copies.select("order_id", F.inline(F.aggregate("copies", start, judge)["kept"]))
    return kept.select(*StructType.fromDDL(KEPT_SCHEMA).names)


def remember(remembered: DataFrame, kept: DataFrame, newest: int, delay_seconds: int) -> DataFrame:
    """The order ids whose delay is not over at ``newest``, the latest time of the stream in microseconds."""
    latest = remembered.union(kept.select("order_id", F.unix_micros("timestamp").alias("kept_at"))).groupBy("order_id").agg(
        F.max("kept_at").alias("kept_at"))
    return latest.where(F.col("kept_at") + delay_seconds * 1_000_000 >= newest)


def run_without_redeliveries(messages: DataFrame, out: str, memory: str, checkpoint: str, delay_seconds: int = 120) -> DataFrame:
    """Drain the stream of topic messages; return all kept orders.

    Messages must arrive in log order.  The result doesn't depend on how they are cut into
    batches, and a batch that runs again replaces what it wrote.
    """
    spark = messages.sparkSession
    shared_root(spark)
    write, memory = per_batch_folders(out), CarriedTable(spark, memory, REMEMBERED_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        before = memory.before(batch_id)
        orders = decode_orders(batch, keep=("timestamp", "partition", "offset"))
        kept = without_redeliveries(orders, before, delay_seconds).checkpoint()
        write(kept, batch_id)
        newest = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        memory.store(batch_id, before if newest is None else remember(before, kept, newest, delay_seconds))

    drain(messages.writeStream.foreachBatch(process), checkpoint)
    return read_batches(spark, out, StructType.fromDDL(KEPT_SCHEMA)).drop(BATCH_COLUMN)
