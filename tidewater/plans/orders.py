"""Furniture order topic: archive, replay, decoding, validation and summaries.

Order messages are JSON objects ``{order_id, customer_id, furniture, color,
price, ts}`` with epoch-second ``ts`` up to an hour before the record
timestamp.  Values are dirty (wrong JSON types, missing members, malformed
text) and about 1% of orders are redelivered as new records.  Decoding is
strict; see :mod:`tidewater.functions.payloads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.payloads import ORDER_FIELDS, decode_orders, duckdb_decode_sql
from tidewater.session import fresh_path
from tidewater.sources import files
from tidewater.sources.topics import TOPIC_COLUMNS, read_stored_topic, replay_partition
from tidewater.sources.warehouse import Warehouse, scratch_warehouse

ORDER_COLUMNS = [n for n, _ in ORDER_FIELDS]
_DECODED_SQL = duckdb_decode_sql("order_messages", ORDER_FIELDS,
                                 keep=("partition", "\"offset\"", "timestamp", "value"))


def topic_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/order_messages.parquet"


# ---------------------------------------------------------------- archive

def archive(messages: DataFrame, path: str) -> DataFrame:
    """Write every message with its metadata and text value as Parquet; read it back."""
    rows = messages.select(*TOPIC_COLUMNS, F.col("value").cast("string").alias("value_text"))
    files.write_parquet(rows, path)
    return messages.sparkSession.read.parquet(path)


ORDER_TOPIC_ARCHIVE_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType, decode(value) AS value_text
FROM order_messages
"""


def last_messages(messages: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest messages (timestamp, partition, offset descending)."""
    return (messages.orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc())
            .limit(n)
            .select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value_text")))


LAST_ORDER_MESSAGES_SQL = """
SELECT partition, "offset", timestamp, decode(value) AS value_text FROM order_messages
ORDER BY timestamp DESC, partition DESC, "offset" DESC LIMIT 5
"""


# ---------------------------------------------------------------- decoding

def decoded(messages: DataFrame) -> DataFrame:
    return decode_orders(messages)


ORDER_DECODE_SQL = f"SELECT partition, \"offset\", {', '.join(ORDER_COLUMNS)} FROM ({_DECODED_SQL})"
ORDER_DECODE_LOW_LATENCY_SQL = ORDER_DECODE_SQL


def partition_replay(messages: DataFrame, partition: int = 2, start_offset: int = 0) -> DataFrame:
    """Decoded messages of one partition from an offset on."""
    return decode_orders(replay_partition(messages, partition, start_offset))


ORDER_PARTITION_REPLAY_SQL = ORDER_DECODE_SQL + " WHERE partition = 2 AND \"offset\" >= 0"


def _with_status(messages: DataFrame, keep) -> DataFrame:
    out = decode_orders(messages, keep=keep, object_flag="is_object")
    complete = F.lit(True)
    for name in ORDER_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    status = (F.when(~F.col("is_object"), "malformed")
              .when(~complete, "incomplete")
              .otherwise("valid"))
    return out.withColumn("status", status)


def validate(messages: DataFrame) -> DataFrame:
    """Every message with a status: ``valid``, ``incomplete`` or ``malformed``.

    ``malformed``: NULL or not exactly one JSON object; ``incomplete``: an
    object with a field missing, NULL or of the wrong JSON type.  Extra
    members do not matter.
    """
    return _with_status(messages, ("partition", "offset")).select(
        "partition", "offset", "status", *ORDER_COLUMNS)


ORDER_MESSAGE_VALIDATION_SQL = f"""
SELECT partition, "offset",
  CASE WHEN NOT is_object THEN 'malformed'
       WHEN {' OR '.join(f'{c} IS NULL' for c in ORDER_COLUMNS)} THEN 'incomplete'
       ELSE 'valid' END AS status, {', '.join(ORDER_COLUMNS)}
FROM ({_DECODED_SQL})
"""


def route_valid_orders(messages: DataFrame, warehouse: Warehouse, quarantine_path: str,
                       table: str = "orders") -> None:
    """Append valid orders to the warehouse; write the others, raw, to quarantine.

    Quarantined rows keep every topic column plus ``reason`` (the status).
    Each output re-reads and re-checks the topic instead of caching it:
    decoding is cheap next to holding a whole topic in memory.
    """
    checked = _with_status(messages, TOPIC_COLUMNS)
    warehouse.append(checked.where(F.col("status") == "valid").select(*ORDER_COLUMNS), table)
    (checked.where(F.col("status") != "valid")
     .select(*TOPIC_COLUMNS, F.col("status").alias("reason"))
     .write.mode("append").parquet(quarantine_path))


# ---------------------------------------------------------------- summaries

def redelivery_dedup(messages: DataFrame) -> DataFrame:
    """First message in log order for each order id, redelivered copies removed.

    ``min(struct(timestamp, partition, offset, ...))`` per order id is an
    exact first-in-log-order pick with map-side partial aggregation, so a
    heavily redelivered id never gathers its copies in one place.
    """
    dec = decode_orders(messages, keep=("timestamp", "partition", "offset"))
    first = F.min(F.struct("timestamp", "partition", "offset", *[c for c in ORDER_COLUMNS if c != "order_id"]))
    return (dec.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(first.alias("m"))
            .select("order_id", "m.partition", "m.offset",
                    *[F.col(f"m.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"]))


ORDER_REDELIVERY_DEDUP_SQL = f"""
SELECT order_id, partition, "offset", {', '.join(c for c in ORDER_COLUMNS if c != 'order_id')}
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY timestamp, partition, "offset") AS rn
      FROM ({_DECODED_SQL}) WHERE order_id IS NOT NULL)
WHERE rn = 1
"""


# Room of each furniture type (literal lookup rows).
ROOM_LOOKUP = [("Chair", "dining"), ("Table", "dining"), ("Desk", "office"),
               ("Sofa", "living"), ("Bed", "bedroom")]


def orders_per_room(messages: DataFrame) -> DataFrame:
    """Orders per room through a small literal lookup; unmatched furniture has a NULL room.

    The lookup has a fixed handful of rows, so it is broadcast.
    """
    spark = messages.sparkSession
    rooms = spark.createDataFrame(ROOM_LOOKUP, "furniture string, room string")
    dec = decode_orders(messages, keep=())
    return (dec.join(F.broadcast(rooms), "furniture", "left")
            .groupBy("room").agg(F.count(F.lit(1)).alias("orders")))


FURNITURE_ROOM_LOOKUP_SQL = f"""
SELECT r.room, COUNT(*) AS orders
FROM ({_DECODED_SQL}) d LEFT JOIN (VALUES {', '.join(f"('{a}', '{b}')" for a, b in ROOM_LOOKUP)}) r(furniture, room)
  ON d.furniture = r.furniture
GROUP BY r.room
"""

LIVE_AVERAGE_PRICE_SQL = f"SELECT furniture, AVG(price) AS avg_price FROM ({_DECODED_SQL}) GROUP BY furniture"
ORDER_RUNNING_COUNT_PER_CUSTOMER_SQL = (f"SELECT customer_id, COUNT(*) AS orders FROM ({_DECODED_SQL}) "
                                        f"GROUP BY customer_id")
ORDER_HOURLY_REVENUE_SQL = f"""
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 3600) AS window_end, COUNT(*) AS orders, SUM(price)::BIGINT AS revenue
FROM (SELECT price, ts - ((ts % 3600) + 3600) % 3600 AS w FROM ({_DECODED_SQL}) WHERE ts IS NOT NULL AND price IS NOT NULL)
GROUP BY w
"""


# ---------------------------------------------------------------- jobs

def run_order_topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    return archive(read_stored_topic(spark, topic_path(folder)), fresh_path(spark, "order-archive"))


def run_last_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return last_messages(read_stored_topic(spark, topic_path(folder)))


def run_order_partition_replay(spark: SparkSession, folder: str, partition: int = 2,
                               start_offset: int = 0) -> DataFrame:
    return partition_replay(read_stored_topic(spark, topic_path(folder)), partition, start_offset)


def run_order_message_validation(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_stored_topic(spark, topic_path(folder))
    route_valid_orders(messages, scratch_warehouse(spark, "orders"), fresh_path(spark, "order-quarantine"))
    return validate(messages)


def run_order_redelivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return redelivery_dedup(read_stored_topic(spark, topic_path(folder)))


def run_furniture_room_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return orders_per_room(read_stored_topic(spark, topic_path(folder)))
