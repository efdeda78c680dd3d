"""Sensor readings as a batch table: per-user statistics, labels, lateness per file.

``arrival_file`` numbers the landing file of each reading; event time is
``Creation_Time`` (epoch nanoseconds) cut to microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.asof import match_other_source
from tidewater.plans import read_table


def _event_micros():
    return F.expr("Creation_Time div 1000")


def axis_stats(readings: DataFrame) -> DataFrame:
    """Per (User, gt): readings, axis means and the largest vector magnitude."""
    complete = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    magnitude = F.when(complete, F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z")))
    return (readings.groupBy("User", "gt")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("x").alias("avg_x"), F.avg("y").alias("avg_y"),
                 F.avg("z").alias("avg_z"), F.max(magnitude).alias("max_magnitude")))


ACTIVITY_AXIS_STATS_SQL = """
SELECT "User", gt, COUNT(*) AS readings, AVG(x) AS avg_x, AVG(y) AS avg_y, AVG(z) AS avg_z,
       MAX(CASE WHEN x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL THEN sqrt(x*x + y*y + z*z) END) AS max_magnitude
FROM activity_readings GROUP BY "User", gt
"""


def label_count(readings: DataFrame) -> DataFrame:
    """Exact number of distinct labels; NULL counts as one label."""
    return readings.select("gt").distinct().agg(F.count(F.lit(1)).alias("labels"))


ACTIVITY_LABEL_COUNT_SQL = "SELECT COUNT(*) AS labels FROM (SELECT DISTINCT gt FROM activity_readings)"


def late_limits(readings: DataFrame, delay_us: int) -> DataFrame:
    """Per landing file, the event time at or behind which its readings are late: (arrival_file, limit_us).

    That is the largest event time of all earlier files, cut to milliseconds, less the
    delay; null for the first file.  Files are few, so the running maximum runs over a
    one-row-per-file summary.
    """
    per_file = readings.groupBy("arrival_file").agg(F.max(_event_micros()).alias("max_us"))
    earlier = Window.orderBy("arrival_file").rowsBetween(Window.unboundedPreceding, -1)
    return per_file.select(
        "arrival_file",
        (F.floor(F.max("max_us").over(earlier) / 1000) * 1000 - F.lit(delay_us)).cast("bigint").alias("limit_us"))


def late_readings(readings: DataFrame, delay_minutes: int = 30) -> DataFrame:
    """Per landing file: rows, and rows at or behind (latest earlier event time - delay)."""
    micros = _event_micros()
    cutoff = late_limits(readings, delay_minutes * 60_000_000)
    late = F.coalesce(micros <= F.col("limit_us"), F.lit(False))
    return (readings.join(cutoff, "arrival_file")
            .groupBy("arrival_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late")))


ACTIVITY_LATE_READINGS_SQL = """
WITH f AS (SELECT arrival_file, MAX(Creation_Time // 1000) AS m FROM activity_readings GROUP BY arrival_file),
     lim AS (SELECT arrival_file,
                    (MAX(m) OVER (ORDER BY arrival_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) // 1000) * 1000
                    - 1800000000 AS limit_us FROM f)
SELECT a.arrival_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE a.Creation_Time // 1000 <= lim.limit_us) AS late
FROM activity_readings a JOIN lim USING (arrival_file) GROUP BY a.arrival_file
"""


def align_devices(readings: DataFrame) -> DataFrame:
    """Each reading beside the last earlier reading of the same user's other devices.

    Copies of a reading are merged, with the largest value of each axis.  Readings without user,
    device or time are left out.  The ``other_`` columns are null where no other device was heard before.
    """
    once = readings.where("User is not null and Device is not null and Creation_Time is not null").groupBy(
        "User", "Device", "Index", "Creation_Time").agg(*[F.max(axis).alias(axis) for axis in "xyz"])
    matched = match_other_source(once, key="User", time="Creation_Time", source="Device", rank="Index")
    other = {"Device": "other_device", "Index": "other_index", "Creation_Time": "other_time", "x": "other_x", "y": "other_y", "z": "other_z"}
    return matched.select(*once.columns, *[F.col(f"match.{column}").alias(name) for column, name in other.items()])


DEVICE_ALIGNMENT_SQL = """
WITH r AS (SELECT "User", Device, "Index", Creation_Time, MAX(x) AS x, MAX(y) AS y, MAX(z) AS z FROM activity_readings
           WHERE "User" IS NOT NULL AND Device IS NOT NULL AND Creation_Time IS NOT NULL GROUP BY ALL),
     best AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY "User", Device, Creation_Time ORDER BY "Index" DESC NULLS LAST) = 1),
     devices AS (SELECT DISTINCT "User", Device AS other FROM r),
     pairs AS (SELECT r.*, other FROM r LEFT JOIN devices d ON r."User" = d."User" AND r.Device <> other),
     m AS (SELECT p.*, b.Device AS other_device, b."Index" AS other_index, b.Creation_Time AS other_time, b.x AS other_x, b.y AS other_y, b.z AS other_z
           FROM pairs p ASOF LEFT JOIN best b ON p."User" = b."User" AND p.other = b.Device AND p.Creation_Time > b.Creation_Time)
SELECT * EXCLUDE (other) FROM m
QUALIFY row_number() OVER (PARTITION BY "User", Device, "Index", Creation_Time
                           ORDER BY other_time DESC NULLS LAST, other_index DESC NULLS LAST, other_device DESC NULLS LAST) = 1
"""


def run_activity_axis_stats(spark: SparkSession, folder: str) -> DataFrame:
    return axis_stats(read_table(spark, folder, "activity_readings"))


def run_activity_label_count(spark: SparkSession, folder: str) -> DataFrame:
    return label_count(read_table(spark, folder, "activity_readings"))


def run_activity_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    return late_readings(read_table(spark, folder, "activity_readings"))


def run_activity_device_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return align_devices(read_table(spark, folder, "activity_readings"))
