"""Recording sessions of the sensor stream, exact however late readings arrive.

A session ends when a device is silent for longer than a pause.  A late reading can
extend a session or join two, so sessions themselves can't be final state.  The stream
keeps cells instead: for each device and stretch of time as long as the pause, the first and last
reading and their number.  Readings of one cell always belong together, and cells
add up in any order.  Sessions are read from the cells; a device has few of them,
however many readings it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.streaming.activity import run_update, with_event_time
from tidewater.streaming.runner import snapshot

CELL = ["User", "Device", "cell"]


def reading_cells(readings: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """First and last event time and number of readings per user, device and cell of the pause's length."""
    micros, pause = F.unix_micros("event_time"), pause_seconds * 1_000_000
    return with_event_time(readings).where("event_time is not null").groupBy(
        "User", "Device", (micros - F.pmod(micros, F.lit(pause))).alias("cell")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("readings"))


def sessions(cells: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """Join cells that no pause separates: (User, Device, session_start, session_end, readings)."""
    order = Window.partitionBy("User", "Device").orderBy("cell")
    silent = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > pause_seconds * 1_000_000
    numbered = cells.withColumn("starts", F.coalesce(silent, F.lit(False)).cast("int")).withColumn("session", F.sum("starts").over(order))
    return numbered.groupBy("User", "Device", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("readings").alias("readings")).drop("session")


def run_sessions(stream: DataFrame, out: str, checkpoint: str, pause_seconds: int = 60) -> DataFrame:
    """Drain the stream of readings; return the sessions of everything that has arrived."""
    cells = reading_cells(stream, pause_seconds)
    return sessions(snapshot(run_update(cells, out, checkpoint), CELL), pause_seconds)


RECORDING_SESSIONS_SQL = """
WITH t AS (SELECT "User", Device, make_timestamp(Creation_Time // 1000) AS event FROM activity_readings WHERE Creation_Time IS NOT NULL),
     s AS (SELECT *, coalesce(event - lag(event) OVER w > INTERVAL 1 MINUTE, false) AS starts FROM t WINDOW w AS (PARTITION BY "User", Device ORDER BY event)),
     n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY "User", Device ORDER BY event) AS session FROM s)
SELECT "User", Device, min(event) AS session_start, max(event) AS session_end, count(*) AS readings
FROM n GROUP BY "User", Device, session
"""
