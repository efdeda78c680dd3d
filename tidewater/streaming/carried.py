"""Small tables that a stream carries from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class CarriedTable:
    """What a ``foreachBatch`` function remembers, on shared storage.

    Batches take turns between two folders: each reads what the batch before stored
    and replaces what the one before that stored.  So storage stays bounded, and a
    batch that runs again finds the same rows as the first time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        """The rows stored by the batch before; none for the first batch."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{(batch_id - 1) % 2}")

    def store(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")
