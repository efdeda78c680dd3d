"""Running aggregates in log order that stay parallel under any skew.

A plain ``avg() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a
key to one task; with a handful of keys (departments, furniture types) one
task would sort a third of the data, and cutting the log into time buckets
still fails when one burst holds most of the rows.  Here the rows are
range-partitioned on (key, log order) into evenly sized, contiguous
stretches -- a key with many rows spans several partitions:

1. the range-partitioned rows are checkpointed with their partition id, so
   every later step sees the same stretches;
2. sums and counts per (key, partition) -- one small row per stretch;
3. totals of all earlier stretches of the key -- a window over that small table;
4. a window per (partition, key) for the running part inside a stretch,
   plus the carried totals from step 3.

No step holds more than one partition's rows of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_root


def running_mean(df: DataFrame, key: str, value: str, order: list[str], name: str = "running_mean",
                 partitions: int | None = None, start: DataFrame | None = None) -> DataFrame:
    """Add ``name``: mean of non-NULL ``value`` over rows of the same ``key``
    up to and including this row in ``order``.

    ``order`` must be a total order within a key (for a log: timestamp,
    partition, offset).  NULL when no value has been seen yet.  Rows with a
    NULL ``key`` are dropped.  ``partitions`` fixes the number of stretches;
    by default adaptive execution sizes them (coalescing adjacent ranges
    keeps each stretch contiguous).  ``start`` optionally carries totals from
    rows seen before ``df`` (columns ``key``, ``start_sum``, ``start_count``;
    one row per key), as a stream does from earlier micro-batches.
    """
    shared_root(df.sparkSession)
    range_by = [F.col(key), *[F.col(c) for c in order]]
    rows = df.where(F.col(key).isNotNull())
    ranged = ((rows.repartitionByRange(partitions, *range_by) if partitions else rows.repartitionByRange(*range_by))
              .withColumn("__part", F.spark_partition_id())
              .checkpoint())
    per_part = (ranged.groupBy(key, "__part")
                .agg(F.sum(value).alias("__s"), F.count(value).alias("__c")))
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(key, "__part",
                              F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__s0"),
                              F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__c0"))
    if start is not None:
        carried = (carried.join(start.select(key, "start_sum", "start_count"), key, "left")
                   .select(key, "__part",
                           (F.col("__s0") + F.coalesce(F.col("start_sum"), F.lit(0))).alias("__s0"),
                           (F.col("__c0") + F.coalesce(F.col("start_count"), F.lit(0))).alias("__c0")))
    within = (Window.partitionBy("__part", key).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = F.col("__s0") + F.coalesce(F.sum(value).over(within), F.lit(0))
    c = F.col("__c0") + F.count(value).over(within)
    return (ranged.join(carried, [key, "__part"], "inner")
            .withColumn(name, F.when(c > 0, s.cast("double") / c))
            .drop("__part", "__s0", "__c0"))
