"""Online-retail invoice lines: revenue, invoices, customers and cleaning.

The lines arrive as CSV text (every column a string) with dirty numeric
cells, cancelled invoices (``C`` prefix, negative quantities) and exact
repeated lines.  A line contributes ``Quantity x UnitPrice`` only when both
cells are clean numbers; sums are exact decimals, cast to double once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.plans import read_table

RETAIL_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity",
                  "InvoiceDate", "UnitPrice", "CustomerID", "Country"]

# Regular expressions shared with the SQL statements below.
_TRIM = r"'^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$'"
_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"

# Per-line contribution in DuckDB SQL, shared by the statements below.
_VALUED_LINES_SQL = f"""
  SELECT *, CAST(q AS DECIMAL(38,6)) * CAST(p AS DECIMAL(38,6)) AS line_value FROM (
    SELECT *,
      CASE WHEN regexp_matches(regexp_replace(Quantity, {_TRIM}, '', 'g'), {_INT})
           THEN TRY_CAST(regexp_replace(Quantity, {_TRIM}, '', 'g') AS DECIMAL(18,0)) END AS q,
      CASE WHEN regexp_matches(regexp_replace(UnitPrice, {_TRIM}, '', 'g'), {_DEC})
           THEN TRY_CAST(regexp_replace(UnitPrice, {_TRIM}, '', 'g') AS DECIMAL(18,6)) END AS p
    FROM retail_lines)
"""


def valued_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_value``: exact Quantity x UnitPrice, NULL unless both are clean.

    Values are added up by :func:`tidewater.functions.text.exact_sum`.
    """
    cells = lines.withColumns({"__quantity": text.trimmed("Quantity"), "__price": text.trimmed("UnitPrice")})
    return cells.withColumn("line_value", text.exact_product(F.col("__quantity"), F.col("__price"))).drop("__quantity", "__price")


# ---------------------------------------------------------------- revenue

def revenue_by_country(lines: DataFrame) -> DataFrame:
    """Sales value per country as written, largest first, NULL revenues last."""
    return (valued_lines(lines)
            .groupBy("Country")
            .agg(text.exact_sum("line_value").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last()))


def query_csv(spark: SparkSession, path: str, query: str = "SELECT * FROM retail", view: str = "retail") -> DataFrame:
    """Run a SQL query over headered CSV files of retail lines, seen as text in a temporary view."""
    from tidewater.sources import files

    schema = ", ".join(f"{c} string" for c in RETAIL_COLUMNS)
    files.read_text_csv(spark, path, schema).createOrReplaceTempView(view)
    return spark.sql(query)


REVENUE_BY_COUNTRY_SQL = f"""
SELECT Country, CAST(SUM(line_value) AS DOUBLE) AS revenue
FROM ({_VALUED_LINES_SQL}) GROUP BY Country ORDER BY revenue DESC NULLS LAST
"""


def monthly_revenue_by_country(lines: DataFrame) -> DataFrame:
    """Sales value and contributing lines per country and invoice month."""
    month = F.trunc(F.to_date(text.us_datetime("InvoiceDate")), "month")
    return (valued_lines(lines)
            .withColumn("month", month)
            .where(F.col("month").isNotNull() & F.col("line_value").isNotNull())
            .groupBy("Country", "month")
            .agg(text.exact_sum("line_value").alias("revenue"), F.count(F.lit(1)).alias("lines")))


MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT Country, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(SUM(line_value) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM (SELECT *, CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$')
                     THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ts
      FROM ({_VALUED_LINES_SQL}))
WHERE ts IS NOT NULL AND line_value IS NOT NULL
GROUP BY Country, month
"""


def revenue_subtotals(lines: DataFrame) -> DataFrame:
    """Sales value per country and month, per country, per month and overall, told apart by ``level``.

    Lines are summed once per country and month; the totals are formed from those sums.
    Lines without a country or a readable date are groups of their own.
    """
    month = F.trunc(F.to_date(text.us_datetime("InvoiceDate")), "month")
    groups = valued_lines(lines).groupBy("Country", month.alias("month")).agg(
        F.struct(F.sum("line_value.exact").alias("exact"), F.sum("line_value.rest").alias("rest")).alias("value"),
        F.count("line_value").alias("lines"))
    country, period = F.col("Country"), F.col("month")
    level = F.element_at(F.array(*map(F.lit, ("country_month", "country", "month", "all"))), (F.grouping_id() + 1).cast("int"))
    return groups.groupingSets([[country, period], [country], [period], []], country, period).agg(
        level.alias("level"), text.exact_sum("value").alias("revenue"), F.sum("lines").alias("lines")).select(
        "level", "Country", "month", "revenue", "lines")


REVENUE_SUBTOTALS_SQL = f"""
SELECT ['country_month', 'country', 'month', 'all'][GROUPING(Country, month) + 1] AS level, Country, month,
       CAST(SUM(line_value) AS DOUBLE) AS revenue, COUNT(line_value) AS lines
FROM (SELECT *, CAST(date_trunc('month', CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$')
                     THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END) AS DATE) AS month
      FROM ({_VALUED_LINES_SQL}))
GROUP BY GROUPING SETS ((Country, month), (Country), (month), ())
"""


def top_customers_by_revenue(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest sales value, ranked 1..n.

    ``orderBy().limit()`` plans as a bounded top-k (each task keeps ``n``
    rows), so ranking afterwards touches only ``n`` rows.
    """
    per_customer = (valued_lines(lines)
                    .where(F.col("CustomerID").isNotNull())
                    .groupBy("CustomerID")
                    .agg(text.exact_sum("line_value").alias("revenue"))
                    .where(F.col("revenue").isNotNull()))
    order = [F.col("revenue").desc(), F.col("CustomerID").asc()]
    top = per_customer.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "CustomerID", "revenue")


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, CustomerID) AS INTEGER) AS rank, CustomerID, revenue
FROM (SELECT CustomerID, CAST(SUM(line_value) AS DOUBLE) AS revenue
      FROM ({_VALUED_LINES_SQL}) WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
WHERE revenue IS NOT NULL ORDER BY revenue DESC, CustomerID LIMIT 20
"""


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per invoice: lines, value, distinct customers and countries."""
    return (valued_lines(lines)
            .where(F.col("InvoiceNo").isNotNull())
            .groupBy("InvoiceNo")
            .agg(F.count(F.lit(1)).alias("lines"),
                 text.exact_sum("line_value").alias("total"),
                 F.countDistinct("CustomerID").alias("customers"),
                 F.countDistinct("Country").alias("countries"))
            .withColumn("cancelled", F.col("InvoiceNo").startswith("C")))


INVOICE_TOTALS_SQL = f"""
SELECT InvoiceNo, COUNT(*) AS lines, CAST(SUM(line_value) AS DOUBLE) AS total,
       COUNT(DISTINCT CustomerID) AS customers, COUNT(DISTINCT Country) AS countries,
       starts_with(InvoiceNo, 'C') AS cancelled
FROM ({_VALUED_LINES_SQL}) WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
"""


def cancellation_rate_by_country(lines: DataFrame) -> DataFrame:
    """Share of distinct invoices per country that were cancelled."""
    invoices = (lines.where(F.col("InvoiceNo").isNotNull())
                .select("Country", "InvoiceNo").distinct())
    return (invoices.groupBy("Country")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_if(F.col("InvoiceNo").startswith("C")).alias("cancelled"))
            .withColumn("cancel_rate", F.col("cancelled").cast("double") / F.col("invoices")))


CANCELLATION_RATE_BY_COUNTRY_SQL = """
SELECT Country, COUNT(*) AS invoices, COUNT(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled,
       CAST(COUNT(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS DOUBLE) / COUNT(*) AS cancel_rate
FROM (SELECT DISTINCT Country, InvoiceNo FROM retail_lines WHERE InvoiceNo IS NOT NULL)
GROUP BY Country
"""


def stock_avg_unit_price(lines: DataFrame) -> DataFrame:
    """Mean clean unit price per stock code, ordered by code with NULL first."""
    return (lines.withColumn("__price", text.trimmed("UnitPrice")).withColumn("p", text.exact_product(F.lit("1"), F.col("__price")))
            .groupBy("StockCode")
            .agg((text.exact_sum("p") / F.count("p")).alias("avg_unit_price"))
            .orderBy(F.col("StockCode").asc_nulls_first()))


STOCK_AVG_UNIT_PRICE_SQL = f"""
SELECT StockCode, CAST(SUM(p) AS DOUBLE) / COUNT(p) AS avg_unit_price
FROM ({_VALUED_LINES_SQL}) GROUP BY StockCode ORDER BY StockCode NULLS FIRST
"""


# ---------------------------------------------------------------- counts

def line_count(lines: DataFrame) -> DataFrame:
    """Number of raw lines, repeats and dirty lines included."""
    return lines.agg(F.count(F.lit(1)).alias("lines"))


RETAIL_LINE_COUNT_SQL = "SELECT COUNT(*) AS lines FROM retail_lines"


def cancelled_line_count(lines: DataFrame) -> DataFrame:
    """Lines whose invoice number starts with a capital C."""
    return lines.agg(F.count_if(F.col("InvoiceNo").startswith("C")).alias("cancelled"))


CANCELLED_LINE_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled FROM retail_lines
"""


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop exact repeated lines (NULL equals NULL), keeping one copy."""
    return lines.select(*RETAIL_COLUMNS).distinct()


RETAIL_DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM retail_lines"


def approx_distinct_customers(lines: DataFrame, max_error: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer ids beside the exact count.

    The sketch is run at a fifth of the allowed error so that the estimate
    meets ``max_error`` with a wide margin; ``within_bound`` reports whether
    it did.  Both counts come from one pass with map-side partial aggregates.
    """
    est = F.approx_count_distinct("CustomerID", rsd=max_error / 5)
    exact = F.countDistinct("CustomerID")
    return (lines.agg(est.alias("approx_customers"), exact.alias("exact_customers"))
            .withColumn("within_bound",
                        F.abs(F.col("approx_customers") - F.col("exact_customers"))
                        <= F.lit(max_error) * F.col("exact_customers")))


# ---------------------------------------------------------------- typing

SCHEMA_DOCUMENT = """{
  "type": "struct",
  "fields": [
    {"name": "InvoiceNo", "type": "string", "nullable": true, "metadata": {"unique": true}},
    {"name": "StockCode", "type": "string", "nullable": true, "metadata": {}},
    {"name": "Description", "type": "string", "nullable": true, "metadata": {}},
    {"name": "Quantity", "type": "integer", "nullable": true, "metadata": {}},
    {"name": "InvoiceDate", "type": "date", "nullable": true, "metadata": {}},
    {"name": "UnitPrice", "type": "float", "nullable": true, "metadata": {}},
    {"name": "CustomerID", "type": "string", "nullable": true, "metadata": {}},
    {"name": "Country", "type": "string", "nullable": true, "metadata": {}}
  ]
}"""


def _typed_cell(name: str, data_type: str):
    """Strict conversion of one text cell to the declared type (NULL if unreadable)."""
    if data_type in ("integer", "int"):
        return text.integer_text(name, "int")
    if data_type in ("long", "bigint"):
        return text.integer_text(name, "bigint")
    if data_type == "float":
        return text.float_text(name)
    if data_type == "double":
        return text.decimal_text(name, "double")
    if data_type == "date":
        return F.to_date(text.us_datetime(F.col(name)))
    return F.col(name)


def _document_schema(document: str):
    import json
    from pyspark.sql.types import StructType
    return StructType.fromJson(json.loads(document))


def _typed_columns(document: str):
    """(typed expression, validity check) for every field of a schema document.

    Blank cells are NULL for every typed column.  A check is true when the
    cell is blank or converted cleanly; text columns need no check.
    """
    out = []
    for field in _document_schema(document).fields:
        dt = field.dataType.simpleString()
        if dt == "string":
            out.append((F.col(field.name).alias(field.name, metadata=field.metadata), None))
            continue
        expr = F.when(~text.is_blank(field.name), _typed_cell(field.name, dt)).cast(field.dataType)
        out.append((expr.alias(field.name, metadata=field.metadata),
                    text.is_blank(field.name) | expr.isNotNull()))
    return out


def type_by_document(lines: DataFrame, document: str = SCHEMA_DOCUMENT) -> DataFrame:
    """Type text columns by a stored JSON schema document; unreadable cells become NULL.

    Flags in field metadata (such as ``unique``) are kept as metadata only
    and are not enforced.
    """
    return lines.select(*[expr for expr, _ in _typed_columns(document)])


def split_typed_lines(lines: DataFrame, document: str = SCHEMA_DOCUMENT) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (typed rows, quarantined raw rows).

    A row is kept when each of its typed cells is blank or valid; any other
    row goes unchanged to the quarantine output.
    """
    columns = _typed_columns(document)
    checks = [check for _, check in columns if check is not None]
    valid = checks[0]
    for check in checks[1:]:
        valid = valid & check
    flagged = lines.select(*RETAIL_COLUMNS).withColumn("_valid", valid)
    good = flagged.where(F.col("_valid")).select(*[expr for expr, _ in columns])
    bad = flagged.where(~F.col("_valid")).select(*RETAIL_COLUMNS)
    return good, bad


_TYPED_LINES_SQL = rf"""
SELECT InvoiceNo, StockCode, Description,
  CASE WHEN regexp_matches(regexp_replace(Quantity, {_TRIM}, '', 'g'), {_INT})
       THEN TRY_CAST(regexp_replace(Quantity, {_TRIM}, '', 'g') AS INTEGER) END AS Quantity,
  CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$')
       THEN CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) END AS InvoiceDate,
  CASE WHEN regexp_matches(regexp_replace(UnitPrice, {_TRIM}, '', 'g'), {_DEC})
       THEN TRY_CAST(regexp_replace(UnitPrice, {_TRIM}, '', 'g') AS FLOAT) END AS UnitPrice,
  CustomerID, Country,
  Quantity AS raw_q, InvoiceDate AS raw_d, UnitPrice AS raw_p
FROM retail_lines
"""

RETAIL_SCHEMA_DOCUMENT_SCAN_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM ({_TYPED_LINES_SQL})
"""

RETAIL_TYPED_LOAD_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM ({_TYPED_LINES_SQL})
WHERE (coalesce(trim(raw_q, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '), '') = '' OR Quantity IS NOT NULL)
  AND (coalesce(trim(raw_d, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '), '') = '' OR InvoiceDate IS NOT NULL)
  AND (coalesce(trim(raw_p, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' '), '') = '' OR UnitPrice IS NOT NULL)
"""


# ---------------------------------------------------------------- jobs

def run_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_country(read_table(spark, folder, "retail_lines"))


def partition_by_invoice_month(lines: DataFrame, path: str) -> DataFrame:
    """Write the raw lines as Parquet in ``year=YYYY/month=MM`` folders; read them back.

    Year and month come from ``InvoiceDate`` (``M/d/yyyy H:mm``) as
    zero-padded text; lines whose date does not parse go to the NULL
    partition.  Every column keeps its text.  A month read filters on the
    partition columns only, so only that month's folder is scanned.
    """
    from tidewater.sources import files

    ts = text.us_datetime("InvoiceDate")
    dated = lines.select(*RETAIL_COLUMNS,
                         F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month"))
    files.write_partitioned(dated, path, ["year", "month"])
    schema = ", ".join(f"{c} string" for c in RETAIL_COLUMNS) + ", year string, month string"
    return files.read_partitioned(lines.sparkSession, path, schema)


RETAIL_LINES_TO_PARQUET_SQL = f"""
SELECT {', '.join(RETAIL_COLUMNS)},
       CASE WHEN ts IS NOT NULL THEN strftime(ts, '%Y') END AS year,
       CASE WHEN ts IS NOT NULL THEN strftime(ts, '%m') END AS month
FROM (SELECT *, CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$')
                     THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ts FROM retail_lines)
"""


def run_retail_lines_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    from tidewater.session import fresh_path

    return partition_by_invoice_month(read_table(spark, folder, "retail_lines"), fresh_path(spark, "retail-by-month"))


def run_revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_subtotals(read_table(spark, folder, "retail_lines"))


def run_monthly_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_by_country(read_table(spark, folder, "retail_lines"))


def run_top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_revenue(read_table(spark, folder, "retail_lines"))


def run_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_totals(read_table(spark, folder, "retail_lines"))


def run_cancellation_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_rate_by_country(read_table(spark, folder, "retail_lines"))


def run_stock_avg_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return stock_avg_unit_price(read_table(spark, folder, "retail_lines"))


def run_retail_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return line_count(read_table(spark, folder, "retail_lines"))


def run_cancelled_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_line_count(read_table(spark, folder, "retail_lines"))


def run_retail_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_lines(read_table(spark, folder, "retail_lines"))


def run_approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers(read_table(spark, folder, "retail_lines"))


def run_retail_schema_document_scan(spark: SparkSession, folder: str) -> DataFrame:
    return type_by_document(read_table(spark, folder, "retail_lines"))


def load_typed(lines: DataFrame, warehouse, quarantine_path: str, table: str = "retail") -> DataFrame:
    """Replace the typed table with its declared columns; rows with unreadable cells go to quarantine.

    Returns the typed table as read back from the warehouse.
    """
    good, bad = split_typed_lines(lines)
    warehouse.replace(good, table)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return warehouse.read(table)


def run_retail_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    from tidewater.session import fresh_path
    from tidewater.sources.warehouse import scratch_warehouse

    return load_typed(read_table(spark, folder, "retail_lines"), scratch_warehouse(spark, "retail"),
                      fresh_path(spark, "retail-quarantine"))
