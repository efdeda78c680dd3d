"""Intermediate tables on shared storage.

Operators cut their lineage by writing a table under the session's shared
folder, so a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import fresh_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder, and read from there."""
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_text_batches(spark: SparkSession) -> None:
    """Pass rows to Python workers a thousand at a time: rows with whole texts are large."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
