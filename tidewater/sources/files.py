"""File sources and sinks: text CSV, JSON lines, Parquet (optionally partitioned)."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_text_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Headered CSV with every column kept as text (no inference, no trimming).

    An empty cell is NULL and a quoted empty one an empty text.  Quoted cells may hold
    line breaks, so each file is read by one task.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("nullValue", "\u0000").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON-lines files; the schema is inferred when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def schema_from_document(document: str) -> StructType:
    """A Spark schema from a stored JSON schema document."""
    return StructType.fromJson(json.loads(document))


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with CSV files that carry a header line.

    Leading and trailing spaces are written as they are, so a read with
    :func:`read_text_csv` returns the same text.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with Parquet files."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Replace ``path`` with Parquet split into one folder per value of ``columns``.

    A ``rebalance`` on the partition columns lets adaptive execution size
    the write tasks: rare values share few files, while a very common value
    is split over several tasks instead of landing in one.  The whole
    folder is replaced (static overwrite), never merged.
    """
    (df.hint("rebalance", *columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*columns).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a partitioned Parquet folder with a declared schema.

    A declared schema keeps partition values as written (zero padding and
    text dates survive), and filters on partition columns prune folders.
    """
    return spark.read.schema(schema).parquet(path)


def write_if_nonempty(df: DataFrame, write) -> bool:
    """Run ``write(df)`` only when ``df`` has rows; return whether it wrote.

    The result is persisted so the emptiness probe and the write share one
    computation.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            return False
        write(df)
        return True
    finally:
        df.unpersist()
