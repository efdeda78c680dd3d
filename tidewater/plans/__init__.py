"""End-to-end jobs.  Each module groups the jobs of one data domain.

Every job has a pure transformation (DataFrame in, DataFrame out) and a
``run_*`` entry point that takes a session and the folder holding the input
tables, reads them, runs the transformation and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
