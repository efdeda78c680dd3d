"""As-of matching of rows from different sources, parallel under any skew.

Every row gets the last earlier row of the same key that comes from another source, such as
another device of the same user.  A window over a whole key would sort a busy key in one
task.  Here the rows are cut into ranges of (key, time), so that a busy key spans many:

1. of each range and key, the last row and the last row of another source are found;
2. over these few rows, it is worked out what each range inherits from the ranges before;
3. the inherited rows, two at most, join the range, and windows inside it do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_root

#: Helper columns: number of the range, last row of another source, whether a row is inherited.
PART, ANOTHER, INHERITED = "__part", "__another", "__inherited"


def match_other_source(rows: DataFrame, key: str, time: str, source: str, rank: str, name: str = "match") -> DataFrame:
    """Add ``name``: the latest row of the same ``key``, strictly earlier, from another ``source``.

    It is a struct of all columns but ``key``, null if there is no such row.  Of rows at the same
    time, the one with the largest ``rank`` counts (null is the lowest), then the largest
    ``source``.  ``time`` is a whole number.  Key, time and source are never null, and no two rows
    agree in all four columns.
    """
    shared_root(rows.sparkSession)
    order = [time, rank, source]
    columns = order + [c for c in rows.columns if c not in (key, *order)]
    whole = F.struct(*columns)

    def with_another(some: DataFrame, *group: str) -> DataFrame:
        """Add the last row up to here whose source differs from this row's."""
        so_far = Window.partitionBy(*group).orderBy(*order)
        before = F.col("__before")
        # Where the source changes, the row before is the one; it stays so until the next change.
        return some.withColumn("__before", F.lag(whole).over(so_far)).withColumn(
            ANOTHER, F.last(F.when(before[source] != F.col(source), before), ignorenulls=True).over(
                so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("__before")

    # Rows of one key and time always share a range.
    ranged = rows.repartitionByRange(key, time).withColumn(PART, F.spark_partition_id()).checkpoint()
    latest_first = Window.partitionBy(key, PART).orderBy(F.desc("row"))
    ends = (ranged.groupBy(key, PART, source).agg(F.max(whole).alias("row"))
            .withColumn("place", F.row_number().over(latest_first)).where("place <= 2").select(key, PART, "row.*"))
    final = with_another(ends, key).groupBy(key, PART).agg(F.max(F.struct(whole.alias("row"), ANOTHER)).alias("end"))
    inherited = (final.withColumn("end", F.lag("end").over(Window.partitionBy(key).orderBy(PART)))
                 .select(key, PART, F.explode(F.array("end.row", f"end.{ANOTHER}")).alias("row"))
                 .where("row is not null").select(key, PART, "row.*", F.lit(True).alias(INHERITED)))

    known = with_another(ranged.withColumn(INHERITED, F.lit(False)).unionByName(inherited), PART, key)
    earlier = Window.partitionBy(PART, key).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    last = F.col("__last")
    return (known.withColumn("__last", F.max(F.struct(whole.alias("row"), ANOTHER)).over(earlier))
            .where(~F.col(INHERITED))
            .withColumn(name, F.when(last["row"][source] != F.col(source), last["row"]).otherwise(last[ANOTHER]))
            .select(*rows.columns, name))
