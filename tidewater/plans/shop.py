"""Purchases star: purchases (fact), customers and products (dimensions).

Purchases and customers grow with the data; the product catalog has a
bounded size.  About 2% of purchases name a missing customer and 1% a missing
product; quantities and prices are sometimes NULL.  Line totals are
``quantity x price`` in double from the 32-bit float price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tidewater.operators.relational import join_unique_dimension, ranked_top
from tidewater.plans import read_table
from tidewater.session import fresh_path
from tidewater.sources import files
from tidewater.sources.topics import publish_messages, read_published
from tidewater.sources.warehouse import Warehouse, scratch_warehouse

PURCHASE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price"]
PURCHASE_TOTALS_SCHEMA = ("order_id bigint, customer_id bigint, product_id bigint, quantity int, "
                          "price float, total_price double")


def line_total():
    return F.col("quantity") * F.col("price").cast("double")


def purchase_line_totals(purchases: DataFrame) -> DataFrame:
    """Every purchase with ``total_price`` (NULL when quantity or price is)."""
    return purchases.select(*PURCHASE_COLUMNS, line_total().alias("total_price"))


PURCHASE_LINE_TOTALS_SQL = """
SELECT order_id, customer_id, product_id, quantity, price, quantity * CAST(price AS DOUBLE) AS total_price
FROM shop_purchases
"""


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Total spend per customer id (NULL id is a group)."""
    return purchases.groupBy("customer_id").agg(F.sum(line_total()).alias("total_purchase_amount"))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, SUM(quantity * CAST(price AS DOUBLE)) AS total_purchase_amount
FROM shop_purchases GROUP BY customer_id
"""


def customers_high_mean_spend(purchases: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Customers whose mean line total is strictly above ``threshold`` (HAVING)."""
    return (purchases.groupBy("customer_id")
            .agg(F.avg(line_total()).alias("mean_total"))
            .where(F.col("mean_total") > F.lit(threshold)))


CUSTOMERS_HIGH_MEAN_SPEND_SQL = """
SELECT customer_id, AVG(quantity * CAST(price AS DOUBLE)) AS mean_total
FROM shop_purchases GROUP BY customer_id HAVING AVG(quantity * CAST(price AS DOUBLE)) > 100
"""


def large_purchases(purchases: DataFrame, low: float = 50, high: float = 500) -> DataFrame:
    """Purchases with ``low < price < high`` (strict; NULL prices never match)."""
    return purchases.where((F.col("price") > F.lit(low)) & (F.col("price") < F.lit(high)))


LARGE_PURCHASES_SQL = "SELECT * FROM shop_purchases WHERE price > 50 AND price < 500"


def customers_by_name(customers: DataFrame) -> DataFrame:
    """All customers in one global order: name ascending (NULL first), then id."""
    return customers.orderBy(F.col("name").asc_nulls_first(), F.col("customer_id").asc())


CUSTOMERS_BY_NAME_SQL = "SELECT * FROM shop_customers ORDER BY name ASC NULLS FIRST, customer_id"


def customer_slices_union(customers: DataFrame) -> DataFrame:
    """Positional union (duplicates kept) of ids divisible by 3 and ids divisible by 5."""
    a = customers.where(F.col("customer_id") % 3 == 0)
    b = customers.where(F.col("customer_id") % 5 == 0)
    return a.union(b)


CUSTOMER_SLICES_UNION_SQL = """
SELECT * FROM shop_customers WHERE customer_id % 3 = 0
UNION ALL SELECT * FROM shop_customers WHERE customer_id % 5 = 0
"""


def purchases_with_customers(purchases: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Equi-join purchases to customers keeping both keys (``p_`` and ``c_``).

    Customer ids are unique, which lets outer joins stay skew-safe when one
    customer places a large share of all purchases.
    """
    joined = join_unique_dimension(purchases, customers, "customer_id", "customer_id", how,
                                   "p_customer_id", "c_customer_id")
    return joined.select("order_id", "p_customer_id", "product_id", "quantity", "price",
                         "c_customer_id", "name", "email")


def _customers_join_sql(how: str) -> str:
    return f"""
SELECT p.order_id, p.customer_id AS p_customer_id, p.product_id, p.quantity, p.price,
       c.customer_id AS c_customer_id, c.name, c.email
FROM shop_purchases p {how} JOIN shop_customers c ON p.customer_id = c.customer_id
"""


PURCHASES_CUSTOMERS_INNER_SQL = _customers_join_sql("INNER")
PURCHASES_CUSTOMERS_LEFT_SQL = _customers_join_sql("LEFT")
PURCHASES_CUSTOMERS_RIGHT_SQL = _customers_join_sql("RIGHT")
PURCHASES_CUSTOMERS_FULL_SQL = _customers_join_sql("FULL OUTER")


def star_join(purchases: DataFrame, customers: DataFrame, products: DataFrame,
              strategy: str = "auto") -> DataFrame:
    """One wide row per purchase with a known customer and product.

    ``strategy``: ``auto`` lets the optimizer choose from table statistics,
    ``merge`` forces shuffled sort-merge joins.  Both give the same rows.  Colliding names get a ``customer_``/``product_`` prefix.
    """
    cust = customers.select("customer_id", F.col("name").alias("customer_name"), "email")
    prod = products.select("product_id", F.col("name").alias("product_name"),
                           F.col("price").alias("product_price"))
    if strategy == "merge":
        cust, prod = cust.hint("merge"), prod.hint("merge")
    return (purchases.join(cust, "customer_id").join(prod, "product_id")
            .select("order_id", "customer_id", "product_id", "quantity", "price",
                    "customer_name", "email", "product_name", "product_price"))


STAR_JOIN_PURCHASES_SQL = """
SELECT p.order_id, p.customer_id, p.product_id, p.quantity, p.price,
       c.name AS customer_name, c.email, d.name AS product_name, d.price AS product_price
FROM shop_purchases p JOIN shop_customers c ON p.customer_id = c.customer_id
JOIN shop_products d ON p.product_id = d.product_id
"""


def product_revenue_top(purchases: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest revenue, ranked, with their names.

    Revenue is aggregated per product first (map-side partial sums), then
    joined to the catalog, so the join sees one row per product.
    """
    names = products.select("product_id", "name")
    revenue = (purchases.where(F.col("quantity").isNotNull() & F.col("price").isNotNull())
               .groupBy("product_id").agg(F.sum(line_total()).alias("revenue"))
               .join(names, "product_id"))
    ranked = ranked_top(revenue, n, [F.col("revenue").desc(), F.col("product_id").asc()])
    return ranked.select(F.col("rank").cast(IntegerType()).alias("rank"), "product_id", "name", "revenue")


PRODUCT_REVENUE_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, name, revenue
FROM (SELECT p.product_id, d.name, SUM(p.quantity * CAST(p.price AS DOUBLE)) AS revenue
      FROM shop_purchases p JOIN shop_products d ON p.product_id = d.product_id
      WHERE p.quantity IS NOT NULL AND p.price IS NOT NULL GROUP BY p.product_id, d.name)
ORDER BY revenue DESC, product_id LIMIT 10
"""


def product_name_length(products: DataFrame, vectorised: bool = True) -> DataFrame:
    """Code-point length of each product name through a Python function."""
    from tidewater.functions.udfs import name_length_pandas, name_length_rows

    fn = name_length_pandas if vectorised else name_length_rows
    return products.select("product_id", "name", fn(F.col("name")).alias("name_length"))


PRODUCT_NAME_LENGTH_SQL = "SELECT product_id, name, CAST(length(name) AS INTEGER) AS name_length FROM shop_products"


def export_csv_and_read_back(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Replace ``path`` with headered CSV and read it back with declared types."""
    files.write_csv(df, path)
    return df.sparkSession.read.option("header", True).schema(schema).csv(path)


PURCHASES_CSV_EXPORT_SQL = PURCHASE_LINE_TOTALS_SQL


def purchase_messages(purchases: DataFrame) -> DataFrame:
    """Purchases as keyed messages: key = order id text, value = JSON of non-NULL columns."""
    return purchases.select(
        F.col("order_id").cast("string").cast("binary").alias("key"),
        F.to_json(F.struct(*PURCHASE_COLUMNS)).cast("binary").alias("value"))


def copy_sample(warehouse: Warehouse, source: str, target: str, n: int = 10,
                order_by: str = "order_id") -> None:
    """Append the ``n`` first rows of ``source`` (by ``order_by``) to ``target``."""
    sample = warehouse.read(source).orderBy(order_by).limit(n)
    warehouse.append(sample, target)


WAREHOUSE_SAMPLE_APPEND_SQL = """
SELECT * FROM (SELECT * FROM shop_purchases ORDER BY order_id LIMIT 10)
UNION ALL SELECT * FROM (SELECT * FROM shop_purchases ORDER BY order_id LIMIT 10)
"""


# ---------------------------------------------------------------- jobs

def run_purchase_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_line_totals(read_table(spark, folder, "shop_purchases"))


def run_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend(read_table(spark, folder, "shop_purchases"))


def run_customers_high_mean_spend(spark: SparkSession, folder: str) -> DataFrame:
    return customers_high_mean_spend(read_table(spark, folder, "shop_purchases"))


def run_large_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return large_purchases(read_table(spark, folder, "shop_purchases"))


def run_customers_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return customers_by_name(read_table(spark, folder, "shop_customers"))


def run_customer_slices_union(spark: SparkSession, folder: str) -> DataFrame:
    return customer_slices_union(read_table(spark, folder, "shop_customers"))


def _join_job(how: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return purchases_with_customers(read_table(spark, folder, "shop_purchases"),
                                        read_table(spark, folder, "shop_customers"), how)
    return run


run_purchases_customers_inner = _join_job("inner")
run_purchases_customers_left = _join_job("left")
run_purchases_customers_right = _join_job("right")
run_purchases_customers_full = _join_job("full")


def run_star_join_purchases(spark: SparkSession, folder: str, strategy: str = "auto") -> DataFrame:
    return star_join(read_table(spark, folder, "shop_purchases"), read_table(spark, folder, "shop_customers"),
                     read_table(spark, folder, "shop_products"), strategy)


def run_product_revenue_top10(spark: SparkSession, folder: str) -> DataFrame:
    return product_revenue_top(read_table(spark, folder, "shop_purchases"),
                               read_table(spark, folder, "shop_products"))


def run_product_name_length(spark: SparkSession, folder: str) -> DataFrame:
    return product_name_length(read_table(spark, folder, "shop_products"))


def run_purchases_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    totals = purchase_line_totals(read_table(spark, folder, "shop_purchases"))
    path = fresh_path(spark, "purchases-csv")
    export_csv_and_read_back(totals, path, PURCHASE_TOTALS_SCHEMA)
    # The second export replaces the first.
    return export_csv_and_read_back(totals, path, PURCHASE_TOTALS_SCHEMA)


def run_purchases_publish_json(spark: SparkSession, folder: str) -> DataFrame:
    topic_root = fresh_path(spark, "topics")
    publish_messages(purchase_messages(read_table(spark, folder, "shop_purchases")),
                     "purchases_json", folder=topic_root)
    return read_published(spark, "purchases_json", folder=topic_root).select("key", "value")


def run_warehouse_sample_append(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = scratch_warehouse(spark, "shop")
    warehouse.replace(read_table(spark, folder, "shop_purchases"), "purchases")
    copy_sample(warehouse, "purchases", "purchase_sample")
    copy_sample(warehouse, "purchases", "purchase_sample")
    return warehouse.read("purchase_sample")
