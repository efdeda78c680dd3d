"""Sensor readings landed as JSON-lines files, processed as a stream.

Each landed file is new input; event time is the sensor's
``Creation_Time`` (epoch nanoseconds) cut to microseconds in UTC.  Files
can carry late readings (behind the event time already seen) and
redelivered or repeated rows, which is what the watermarked queries below
deal with.

State: distinct-index, running counts and windows without a watermark keep
one entry per key for the life of the query, as their results require.
The watermarked queries (closed windows, de-duplication) drop state once
the watermark passes it.  State is kept on local disk, in one partition for each core
(see :func:`tidewater.streaming.runner.state_settings`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.plans.activity import late_limits as limits_by_file
from tidewater.session import shared_root
from tidewater.streaming.runner import (SAME_BATCH_WATERMARK, drain, read_batches, read_latest_batch, read_output,
                                        session_settings, state_settings, to_batch_folders, to_files)

READING_SCHEMA = StructType([
    StructField("Index", LongType()), StructField("Arrival_Time", LongType()),
    StructField("Creation_Time", LongType()),
    StructField("x", DoubleType()), StructField("y", DoubleType()), StructField("z", DoubleType()),
    StructField("User", StringType()), StructField("Model", StringType()),
    StructField("Device", StringType()), StructField("gt", StringType()),
])
#: Readings with the number of the file they landed in, which is in the name of its folder.
LANDED_SCHEMA = StructType([*READING_SCHEMA.fields, StructField("arrival_file", LongType())])
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]


def batch_scan(spark: SparkSession, landing: str) -> tuple[DataFrame, StructType]:
    """Read all landed files as one batch table; its schema is what streams use.

    Columns have their declared types, also where all their values are missing;
    landing-folder partition columns are not readings.
    """
    table = spark.read.schema(READING_SCHEMA).json(landing).select(*READING_COLUMNS)
    return table, table.schema


def reading_stream(spark: SparkSession, landing: str, schema: StructType = READING_SCHEMA,
                   files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the landed files in arrival order, ``files_per_trigger`` at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(landing)


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time``: ``Creation_Time div 1000`` read as UTC microseconds."""
    return readings.withColumn("event_time", F.timestamp_micros(F.expr("Creation_Time div 1000")))


def late_limits(spark: SparkSession, landing: str, delay: str) -> DataFrame:
    """Per landed file, the event time in microseconds at or behind which its readings are late.

    Stored, so that a stream's micro-batches don't read the files again for it.
    """
    shared_root(spark)
    delay_us = spark.range(1).select(F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {delay}"))).first()[0]
    return limits_by_file(spark.read.schema(LANDED_SCHEMA).json(landing), delay_us).checkpoint()


def with_late_limit(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Give each landed reading the limit of its file, ``limit_us``.

    A watermark only moves between micro-batches, so what is late would depend on how many files
    a batch takes.  With the limit it doesn't, and a few large batches do instead of one for each file.
    A file must not be split between batches.
    """
    return readings.join(F.broadcast(limits), "arrival_file")


def _in_time(readings: DataFrame, time: Column) -> DataFrame:
    """Without the rows whose ``time`` is at or behind the limit of their file, if they have one."""
    if "limit_us" not in readings.columns:
        return readings
    return readings.where(F.coalesce(F.unix_micros(time) > F.col("limit_us"), F.lit(True)))


# ---------------------------------------------------------------- queries

def stair_readings(readings: DataFrame) -> DataFrame:
    """Stateless: readings whose label contains ``stairs`` (case-sensitive), few columns."""
    flagged = readings.withColumn("is_stairs", F.col("gt").like("%stairs%"))
    return (flagged.where(F.col("is_stairs") & F.col("gt").isNotNull())
            .select("gt", "Model", "Arrival_Time", "Creation_Time"))


def distinct_index(readings: DataFrame) -> DataFrame:
    """Each row number once, emitted in the first batch that carries it."""
    return readings.select("Index").dropDuplicates(["Index"])


def running_count_by_label(readings: DataFrame) -> DataFrame:
    """Readings per label; NULL and the text ``null`` are different labels."""
    return readings.groupBy("gt").count()


def window_counts(readings: DataFrame, size: str = "10 minutes", slide: str | None = None,
                  watermark: str | None = None) -> DataFrame:
    """Readings per event-time window ``[start, end)`` aligned to the epoch."""
    timed = with_event_time(readings)
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    placed = _in_time(timed.withColumn("window", window), F.col("window.end"))
    return (placed.groupBy("window").count()
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "count"))


def dedup_user_counts(readings: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Readings per user after dropping repeats of (user, event time).

    Rows at or behind the watermark are dropped as late; repeats are
    remembered until the watermark passes them.
    """
    timed = with_event_time(readings).withWatermark("event_time", delay)
    return _in_time(timed, F.col("event_time")).dropDuplicates(["User", "event_time"]).groupBy("User").count()


# ---------------------------------------------------------------- runners

def run_append(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Drain an append-mode query into Parquet files and read them.

    Watermarked queries test rows for lateness against the watermark reached
    before each batch (see ``SAME_BATCH_WATERMARK``).
    """
    with session_settings(stream.sparkSession, SAME_BATCH_WATERMARK | state_settings(stream.sparkSession)):
        drain(to_files(stream, out), checkpoint)
    return read_output(stream.sparkSession, out, stream.schema)


def run_complete(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Drain a complete-mode query; return the result after the last batch."""
    with session_settings(stream.sparkSession, SAME_BATCH_WATERMARK | state_settings(stream.sparkSession)):
        drain(to_batch_folders(stream, out, "complete"), checkpoint)
    return read_latest_batch(stream.sparkSession, out, stream.schema)


def run_update(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Drain an update-mode query; return every batch's updated rows."""
    with session_settings(stream.sparkSession, state_settings(stream.sparkSession)):
        drain(to_batch_folders(stream, out, "update"), checkpoint)
    return read_batches(stream.sparkSession, out, stream.schema)


def record_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Store a schema (as its JSON document) for later stream definitions."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(path)


def load_schema(spark: SparkSession, path: str) -> StructType:
    """A schema stored by :func:`record_schema`."""
    import json

    return StructType.fromJson(json.loads(spark.read.text(path).first()[0]))
