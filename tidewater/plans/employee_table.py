"""The current record of every employee, kept as a snapshot plus the changes since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.payloads import EMPLOYEE_FIELDS, decode_employees
from tidewater.plans.employees import EMPLOYEE_LATEST_BY_OFFSET_SQL, EMPLOYEE_TYPED_STREAM_SQL, LOG_ORDER, topic_path
from tidewater.session import fresh_path
from tidewater.sources.topics import read_stored_topic
from tidewater.streaming.compaction import CompactedTable

FIELDS = {name: kind for name, kind in EMPLOYEE_FIELDS if name != "emp_id"}

#: Every field with the log position of the message it comes from, so that records can be folded in any order.
SCHEMA = ", ".join(["emp_id string", *[f"{name} struct<timestamp: timestamp, partition: int, offset: bigint, value: {kind}>"
                                       for name, kind in FIELDS.items()], "messages bigint"])


def as_changes(messages: DataFrame) -> DataFrame:
    """One record per message with an employee id; fields that the message lacks are null."""
    decoded = decode_employees(messages, keep=LOG_ORDER).where("emp_id is not null")
    return decoded.select("emp_id", *[F.when(F.col(name).isNotNull(), F.struct(*LOG_ORDER, F.col(name).alias("value"))).alias(name)
                                      for name in FIELDS], F.lit(1).cast("long").alias("messages"))


def fold(records: DataFrame) -> DataFrame:
    """One record per employee: the latest value of every field and the number of messages."""
    return records.groupBy("emp_id").agg(*[F.max(name).alias(name) for name in FIELDS], F.sum("messages").alias("messages"))


def employee_table(spark: SparkSession, path: str) -> CompactedTable:
    return CompactedTable(spark, path, "emp_id", SCHEMA, fold)


def current_records(table: CompactedTable, emp_ids: list[str] | None = None) -> DataFrame:
    """Look up some employees, or all: the latest known value of every field, and their messages so far."""
    return table.lookup(emp_ids).select("emp_id", *[F.col(f"{name}.value").alias(name) for name in FIELDS], "messages")


def load_by_day(messages: DataFrame, table: CompactedTable, compact_every: int = 3) -> None:
    """Store the messages day by day (UTC), with a compaction after every few days."""
    day = F.unix_date(F.to_date("timestamp"))
    days = [row.day for row in messages.select(day.alias("day")).distinct().orderBy("day").collect()]
    for number, one in enumerate(days, 1):
        begin = F.timestamp_seconds(F.lit(one * 86400))
        table.store(as_changes(messages.where((F.col("timestamp") >= begin) & (F.col("timestamp") < begin + F.expr("INTERVAL 1 DAY")))), one)
        if number % compact_every == 0:
            table.compact()


def run_employee_changelog_compaction(spark: SparkSession, folder: str) -> DataFrame:
    table = employee_table(spark, fresh_path(spark, "employee-table"))
    load_by_day(read_stored_topic(spark, topic_path(folder)), table)
    return current_records(table)


EMPLOYEE_RECORDS_SQL = f"""
SELECT latest.*, messages FROM ({EMPLOYEE_LATEST_BY_OFFSET_SQL}) latest
JOIN (SELECT emp_id, COUNT(*) AS messages FROM ({EMPLOYEE_TYPED_STREAM_SQL}) GROUP BY emp_id) USING (emp_id)
"""
