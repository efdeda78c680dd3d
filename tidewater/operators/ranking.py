"""Positions in a global order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_root


def rows_before(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Each different value of ``order`` with the number of rows that have a smaller one.

    Equal values are counted together first.  They are then sorted in ranges, one to a
    task, and only the ranges' totals are added up over all of them.
    """
    shared_root(df.sparkSession)
    ranged = (df.groupBy(*order).agg(F.count(F.lit(1)).alias("__rows"))
              .repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("__range").agg(F.sum("__rows").alias("__total")).select(
        "__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.withColumn("__inside", F.coalesce(F.sum("__rows").over(inside), F.lit(0))).join(starts, "__range").select(
        *order, (F.col("__start") + F.col("__inside")).alias(name))
