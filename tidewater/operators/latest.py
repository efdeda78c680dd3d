"""Latest known value of each column per key, by log position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_non_null(columns: list[str], position: list[str]) -> list[Column]:
    """Aggregates giving, per column, its value in the latest row where it is not NULL.

    ``max_by`` skips rows whose ordering is NULL, so ordering by the log
    position only where the column is present picks the latest non-NULL
    value column by column (one result row may combine several messages).
    Works in batch and streaming aggregations, with map-side partial
    results, so a key with many messages is combined before the shuffle.
    """
    pos = F.struct(*position)
    return [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(c) for c in columns]
