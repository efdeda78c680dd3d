"""Column profiles of the raw tables for the data catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans import read_table

RAW_TABLES = ["retail_lines", "case_reports", "activity_readings", "order_messages", "employee_messages", "employee_pb_files",
              "text_lines", "shop_customers", "shop_products", "shop_purchases"]

#: Text that is empty or has only Unicode white space.
BLANK = r"(?U)\A\s*\z"


def _as_bytes(field: T.StructField) -> Column:
    """Bytes that are the same for equal values of a column, and only for them."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BinaryType):
        return value
    if isinstance(field.dataType, T.FractionalType):
        # Turns -0.0 into 0.0.
        value = value + F.lit(0).cast(field.dataType)
    if isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    return value.cast("string").cast("binary")


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, blanks, distinct values and rows of the most frequent value.

    Columns hold plain values, no arrays or structs.  ``blanks`` is null for columns that aren't text.
    The table is read once.  Equal values are counted before the shuffle, so frequent ones cost no more than rare ones.
    """
    fields = table.schema.fields
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(at).alias("at"), _as_bytes(field).alias("value")) for at, field in enumerate(fields)])).alias("cell"))
    # Every column has a count of its own, also in an empty table.
    columns = table.sparkSession.createDataFrame(
        [(at, None, 0) for at in range(len(fields))], "at int, value binary, n bigint")
    counts = cells.groupBy("cell.at", "cell.value").agg(F.count("*").alias("n")).unionByName(columns)
    n, known = F.col("n"), F.col("value").isNotNull()
    is_text = F.array(*[F.lit(isinstance(field.dataType, T.StringType)) for field in fields])[F.col("at")]
    return counts.groupBy("at").agg(
        F.sum(n).alias("rows"), F.sum(F.when(known, 0).otherwise(n)).alias("nulls"),
        F.sum(F.when(is_text, F.when(F.col("value").cast("string").rlike(BLANK), n).otherwise(0))).alias("blanks"),
        F.count("value").alias("distinct_values"), F.coalesce(F.max(F.when(known, n)), F.lit(0)).alias("most_frequent_rows")).select(
        F.lit(name).alias("table_name"), F.array(*[F.lit(field.name) for field in fields])[F.col("at")].alias("column_name"),
        "rows", "nulls", "blanks", "distinct_values", "most_frequent_rows")


def run_catalog_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_columns(read_table(spark, folder, name), name) for name in RAW_TABLES])
