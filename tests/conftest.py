"""Shared fixtures: one local Spark session, the input-table folders and DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["retail_lines", "case_reports", "activity_readings", "order_messages", "employee_messages",
          "employee_pb_files", "text_lines", "shop_customers", "shop_products", "shop_purchases"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """The sf0.01 tables."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck_tables(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def _norm(v):
    import datetime
    import decimal

    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return (1, "nan" if math.isnan(f) else float(f"{f:.9g}"))
    if isinstance(v, datetime.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (3, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (4, bytes(v).hex())
    return (5, str(v))


def as_bag(rows):
    """Rows as a sorted list of normalised tuples (floats to 9 significant digits)."""
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, expected_rows):
    got = [tuple(r) for r in df.collect()]
    assert as_bag(got) == as_bag(expected_rows)
