"""What retail customers do: retention by cohort, marketing segments, products bought together.

A purchase is a line with a customer, a readable date and an invoice that was not
cancelled (no ``C`` prefix).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.operators.ranking import rows_before
from tidewater.plans import read_table
from tidewater.plans.retail import _VALUED_LINES_SQL, valued_lines
from tidewater.session import shared_root

_SQL_DAY = """CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
                   THEN CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) END"""


def _purchase_day() -> Column:
    """The day of a purchase; NULL for cancelled, undated and unnumbered lines."""
    return F.when(~F.col("InvoiceNo").startswith("C"), F.to_date(text.us_datetime("InvoiceDate")))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    active = (lines.where(F.col("CustomerID").isNotNull())
              .select("CustomerID", F.trunc(_purchase_day(), "month").alias("month"))
              .where(F.col("month").isNotNull()).distinct())
    # After "distinct" a customer has one row for each month.
    cohorts = (active.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
               .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return (cohorts.select("cohort", later.alias("months_later"), "active_customers", size.alias("cohort_size"))
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', {_SQL_DAY}) AS DATE) AS month
           FROM retail_lines WHERE CustomerID IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') AND {_SQL_DAY} IS NOT NULL),
     c AS (SELECT CustomerID, MIN(month) AS cohort FROM p GROUP BY CustomerID),
     s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, COUNT(*) AS active_customers,
       cohort_size, COUNT(*) / cohort_size AS retention
FROM p JOIN c USING (CustomerID) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size
"""


def customer_segments(lines: DataFrame) -> DataFrame:
    """Recency, frequency and value of each customer, each scored from 1 to 5.

    A score is 1 plus the fifths of all customers that are strictly worse in that
    measure, so equal values score the same.  Cancelled and undated lines count for the
    value alone.
    """
    shared_root(lines.sparkSession)
    customers = (valued_lines(lines).where(F.col("CustomerID").isNotNull()).withColumn("day", _purchase_day())
                 .groupBy("CustomerID")
                 .agg(F.max("day").alias("last_purchase"),
                      F.countDistinct(F.when(F.col("day").isNotNull(), F.col("InvoiceNo"))).alias("frequency"),
                      F.coalesce(text.exact_sum("line_value"), F.lit(0.0)).alias("monetary"))
                 .where(F.col("last_purchase").isNotNull())
                 .checkpoint())
    latest, n = customers.agg(F.max("last_purchase"), F.count(F.lit(1))).first()
    scored = customers
    for name, measure in (("r_score", ["last_purchase"]), ("f_score", ["frequency"]), ("m_score", ["monetary"])):
        scored = scored.join(rows_before(customers, measure, "worse"), measure).withColumn(
            name, (F.floor(F.col("worse") * 5 / max(n, 1)) + 1).cast("int")).drop("worse")
    return scored.select("CustomerID", "last_purchase", F.date_diff(F.lit(latest).cast("date"), "last_purchase").alias("recency_days"),
                         "frequency", "monetary", "r_score", "f_score", "m_score")


CUSTOMER_SEGMENTS_SQL = f"""
WITH l AS (SELECT CustomerID, InvoiceNo, line_value, CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN {_SQL_DAY} END AS day
           FROM ({_VALUED_LINES_SQL}) WHERE CustomerID IS NOT NULL),
     c AS (SELECT CustomerID, MAX(day) AS last_purchase, COUNT(DISTINCT InvoiceNo) FILTER (WHERE day IS NOT NULL) AS frequency,
                  COALESCE(SUM(line_value), 0) AS money
           FROM l GROUP BY CustomerID HAVING MAX(day) IS NOT NULL)
SELECT CustomerID, last_purchase, CAST(MAX(last_purchase) OVER () - last_purchase AS INTEGER) AS recency_days,
       frequency, CAST(money AS DOUBLE) AS monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // COUNT(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY money) - 1) // COUNT(*) OVER () AS INTEGER) AS m_score
FROM c
"""


def product_affinity(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products that share at least ``min_support`` of all invoices, in both directions.

    A product of a frequent pair is frequent itself, so the others leave before pairs are
    formed.  However large an invoice, it holds few frequent products.
    """
    shared_root(lines.sparkSession)
    baskets = (lines.where(~F.col("InvoiceNo").startswith("C") & F.col("StockCode").isNotNull())
               .select("InvoiceNo", "StockCode").distinct().checkpoint())
    n = baskets.select("InvoiceNo").distinct().count()
    share = Fraction(str(min_support))
    least = -(-share.numerator * n // share.denominator)
    products = baskets.groupBy("StockCode").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= least)
    frequent = baskets.join(products, "StockCode")
    side = lambda name: frequent.select("InvoiceNo", F.col("StockCode").alias(name), F.col("held").alias(f"{name}_held"))
    pairs = (side("antecedent").join(side("consequent"), "InvoiceNo").where("antecedent != consequent")
             .groupBy("antecedent", "consequent", "antecedent_held", "consequent_held")
             .agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least))
    confidence = F.col("baskets") / F.col("antecedent_held")
    # From whole numbers, so that both directions of a pair have the same lift.
    lift = F.col("baskets") * F.lit(float(n)) / (F.col("antecedent_held").cast("double") * F.col("consequent_held"))
    return pairs.select("antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(float(max(n, 1)))).alias("support"),
                        confidence.alias("confidence"), lift.alias("lift"))


PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM retail_lines WHERE NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL),
     t AS (SELECT COUNT(DISTINCT InvoiceNo) AS n FROM b),
     s AS (SELECT StockCode, COUNT(*) AS held FROM b GROUP BY StockCode),
     p AS (SELECT x.StockCode AS antecedent, y.StockCode AS consequent, COUNT(*) AS baskets
           FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode != y.StockCode GROUP BY ALL)
SELECT antecedent, consequent, baskets, baskets / n AS support, baskets / a.held AS confidence,
       baskets * CAST(n AS DOUBLE) / (CAST(a.held AS DOUBLE) * c.held) AS lift
FROM p JOIN t ON 100 * baskets >= n JOIN s a ON a.StockCode = antecedent JOIN s c ON c.StockCode = consequent
"""


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(read_table(spark, folder, "retail_lines"))


def run_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customer_segments(read_table(spark, folder, "retail_lines"))


def run_product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return product_affinity(read_table(spark, folder, "retail_lines"))
