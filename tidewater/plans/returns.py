"""Returned retail units traced to the purchases they came from."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.plans import read_table

# Executors get the matching function itself, so they need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCT = ["CustomerID", "StockCode"]


def match_returns(lines: DataFrame) -> DataFrame:
    """Units that a customer returned, by purchase: (CustomerID, StockCode, purchased_at, returned_at, units).

    A returned unit belongs to the latest purchased unit of the product that is not yet returned.
    ``purchased_at`` is null where none is left.  Within a minute, purchases come before returns.
    Lines count with a readable quantity and date; returns are on cancelled invoices, with
    negative quantities, and purchases on others.

    Lines are added up by minute first, so even the busiest customer has at most one row a
    minute for a product.  Rows then pass through sorted, and only purchases with units left are remembered.
    """
    cancelled, quantity = F.col("InvoiceNo").startswith("C"), F.col("quantity")
    moved = lines.where("CustomerID is not null and StockCode is not null and InvoiceNo is not null").select(
        *PRODUCT, "InvoiceNo", text.integer_text("Quantity").cast("long").alias("quantity"),
        F.unix_seconds(text.us_datetime("InvoiceDate")).alias("at")).where("at is not null").groupBy(*PRODUCT, "at").agg(
        F.sum(F.when(~cancelled & (quantity > 0), quantity).otherwise(0)).alias("bought"),
        F.sum(F.when(cancelled & (quantity < 0), -quantity).otherwise(0)).alias("returned"))
    with_returns = moved.where("returned > 0").select(*PRODUCT).distinct()
    ordered = (moved.join(with_returns, PRODUCT, "left_semi").select(*PRODUCT, "at", "bought", "returned")
               .repartition(*PRODUCT).sortWithinPartitions(*PRODUCT, "at"))
    matched = ordered.mapInArrow(_latest_purchases, "CustomerID string, StockCode string, purchased bigint, returned bigint, units bigint")
    return matched.select(*PRODUCT, F.timestamp_seconds("purchased").alias("purchased_at"),
                          F.timestamp_seconds("returned").alias("returned_at"), "units")


def _latest_purchases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match units in rows sorted by customer, product and time."""
    names = [*PRODUCT, "purchased", "returned", "units"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    current, kept = None, []
    for batch in batches:
        found = []
        for customer, product, at, bought, returned in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if (customer, product) != current:
                current, kept = (customer, product), []
            if bought:
                kept.append((at, bought))
            while returned:
                purchased, left = kept.pop() if kept else (None, returned)
                units = min(left, returned)
                found.append((customer, product, purchased, at, units))
                returned -= units
                if left > units:
                    kept.append((purchased, left - units))
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def run_retail_returns_matched(spark: SparkSession, folder: str) -> DataFrame:
    return match_returns(read_table(spark, folder, "retail_lines"))
