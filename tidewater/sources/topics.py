"""Topics: partitioned logs of key/value bytes addressed by offset.

Rows have Spark's Kafka shape: ``key, value, topic, partition, offset,
timestamp, timestampType``.  Jobs only see DataFrames of that shape, so the
same code runs on

* a Kafka cluster (``servers=`` given): Spark's ``kafka`` source and sink;
* stored topics: Parquet with the same columns, either an archived topic
  file/folder or a folder per topic written by :func:`publish_messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_stored_topic(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of a stored topic (one Parquet file or a folder)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_stored_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored topic, one file or a folder; each newly landed file is new input."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams refuse the path of a single file but take a pattern that matches it.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if path.endswith(".parquet") else path)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               ending: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Bounded read of a Kafka topic between two offset specifications."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting).option("endingOffsets", ending))
    if options and "assign" in options:
        reader = reader.option("assign", options["assign"])
    else:
        reader = reader.option("subscribe", topic)
    for k, v in (options or {}).items():
        if k != "assign":
            reader = reader.option(k, v)
    return reader.load()


def stream_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest or latest offsets."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def replay_partition(messages: DataFrame, partition: int, start_offset: int = 0) -> DataFrame:
    """Messages of one partition from ``start_offset`` on; nothing is committed.

    On a stored topic this is a pruned scan; on Kafka use ``read_kafka`` with
    ``assign`` and a per-partition ``startingOffsets`` instead.
    """
    return messages.where((F.col("partition") == F.lit(partition)) & (F.col("offset") >= F.lit(start_offset)))


def kafka_replay_options(topic: str, partition: int, start_offset: int) -> dict[str, str]:
    """``read_kafka`` options that read one partition from an offset."""
    return {"assign": f'{{"{topic}":[{partition}]}}',
            "startingOffsets": f'{{"{topic}":{{"{partition}":{start_offset}}}}}'}


def message_text(col: str = "value"):
    """Message bytes as text (UTF-8), NULL for a NULL payload."""
    return F.col(col).cast("string")


def publish_messages(messages: DataFrame, topic: str, servers: str | None = None,
                     folder: str | None = None) -> None:
    """Append ``key``/``value`` messages to a topic.

    With ``servers`` the rows go to Kafka (at-least-once; keyed so consumers
    can de-duplicate), which assigns partitions and offsets.  Otherwise they
    are appended as Parquet to ``<folder>/<topic>`` with ``key``, ``value``,
    ``topic`` and the publish ``timestamp``; a stored topic has no broker to
    number partitions and offsets, so those columns read back as NULL.
    """
    rows = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if servers:
        rows.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return
    if not folder:
        raise ValueError("either servers or folder is required")
    (rows.withColumn("topic", F.lit(topic))
     .withColumn("timestamp", F.current_timestamp())
     .write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}"))


def read_published(spark: SparkSession, topic: str, servers: str | None = None,
                   folder: str | None = None) -> DataFrame:
    """Read back everything published to a topic by :func:`publish_messages`."""
    if servers:
        return read_kafka(spark, servers, topic)
    return spark.read.parquet(f"{folder.rstrip('/')}/{topic}")
