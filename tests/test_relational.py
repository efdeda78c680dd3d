"""Joins, aggregates, running means and plan shapes on small tables built here."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from tidewater.operators.relational import join_keep_keys, ranked_top
from tidewater.operators.running import running_mean
from tidewater.plans import cases, shop
from tidewater.sources import files


def test_join_types_keep_both_keys(spark):
    """Keys that repeat, that are NULL and that only one side has."""
    orders = spark.createDataFrame([(10, 1), (11, 1), (12, None), (13, 8)], "order_id long, buyer long")
    buyers = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "buyer long, tag string")
    both, left, right = {(10, 1, 1), (11, 1, 1)}, {(12, None, None), (13, 8, None)}, {(None, None, 2), (None, None, None)}
    for how, expected in {"inner": both, "left": both | left, "right": both | right, "full": both | left | right}.items():
        joined = join_keep_keys(orders, buyers, "buyer", "buyer", how, "o_buyer", "b_buyer")
        assert {tuple(r) for r in joined.select("order_id", "o_buyer", "b_buyer").collect()} == expected


def star(spark):
    purchases = spark.createDataFrame(
        [(1, 1, 1, 2, 10.0), (2, 1, 2, 1, 5.5), (3, 2, 1, None, 10.0), (4, 9, 1, 1, 1.0),
         (5, 2, 7, 1, 3.0), (6, None, 2, 4, None)],
        "order_id bigint, customer_id bigint, product_id bigint, quantity int, price float")
    customers = spark.createDataFrame([(1, "Ann", "a@x"), (2, None, None), (3, "Cy", "c@x")],
                                      "customer_id bigint, name string, email string")
    products = spark.createDataFrame([(1, "Tin", 9.5), (2, "Mug", None)],
                                     "product_id bigint, name string, price float")
    return purchases, customers, products


def test_star_join_strategies_agree(spark):
    purchases, customers, products = star(spark)
    results = {s: sorted(tuple(r) for r in shop.star_join(purchases, customers, products, s).collect())
               for s in ("auto", "merge")}
    assert results["auto"] == results["merge"]
    assert [r[0] for r in results["auto"]] == [1, 2, 3]
    merge_plan = shop.star_join(purchases, customers, products, "merge")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in merge_plan


def test_spend_and_ranking(spark):
    purchases, _, products = star(spark)
    spend = {r.customer_id: r.total_purchase_amount for r in shop.customer_spend(purchases).collect()}
    assert spend == {1: 25.5, 2: 3.0, 9: 1.0, None: None}
    top = shop.product_revenue_top(purchases, products, 10).collect()
    assert [(r["rank"], r.product_id, r.name, r.revenue) for r in top] == [(1, 1, "Tin", 21.0), (2, 2, "Mug", 5.5)]
    ranked = ranked_top(spark.createDataFrame([(i, i % 3) for i in range(10)], "a int, b int"), 3,
                        [F.col("b").desc(), F.col("a").asc()]).collect()
    assert [(r["rank"], r.a) for r in ranked] == [(1, 2), (2, 5), (3, 8)]


def test_name_length_udfs_agree(spark):
    products = spark.createDataFrame([(1, "apple"), (2, None), (3, "café"), (4, "🍓x")], "product_id bigint, name string")
    rows = shop.product_name_length(products, vectorised=False).collect()
    vec = shop.product_name_length(products, vectorised=True).collect()
    assert [r.name_length for r in rows] == [r.name_length for r in vec] == [5, None, 4, 2]


def test_running_mean_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b"])
        rows.append((key, rng.choice([None, rng.randint(1, 100)]), rng.randint(0, 50), i))
    df = spark.createDataFrame(rows, "k string, v int, t int, seq int")
    # Few partitions for 400 rows: the hot key spans several of them.
    got = {r.seq: r.m for r in running_mean(df, "k", "v", ["t", "seq"], "m", partitions=5).collect()}
    sums = {}
    for k, v, t, seq in sorted(rows, key=lambda r: (r[2], r[3])):
        s, c = sums.get(k, (0, 0))
        if v is not None:
            s, c = s + v, c + 1
        sums[k] = (s, c)
        want = s / c if c else None
        assert (got[seq] is None and want is None) or abs(got[seq] - want) < 1e-9


def test_partition_pruning_and_round_trip(spark):
    rows = [("X1", "Asia", "A", "2021-03-05", "1", "1", None, None, "9"),
            ("X1", "Asia", "A", "2021-04-01", "2", "1", "", None, "9"),
            ("X2", None, "World", "2021-03-31", " ", None, "0.0", None, "9"),
            ("X2", None, "World", "2021-03-31", " ", None, "0.0", None, "9"),
            ("X3", None, "World", "", None, None, None, None, None), ("X3", None, "World", None, None, None, None, None, None)]
    reports = spark.createDataFrame(rows, cases.CASE_SCHEMA)
    path = tempfile.mkdtemp(prefix="tidewater-cases-") + "/by-date"
    back = cases.convert_to_partitioned_parquet(reports, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    back = cases.convert_to_partitioned_parquet(reports.limit(1), path)
    assert back.count() == 1
    cases.convert_to_partitioned_parquet(reports, path)
    month = cases.read_month(spark, path, "2021", "03")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_date" in plan and "StartsWith(report_date" in plan
    assert sorted(r.date for r in month.collect()) == ["2021-03-05", "2021-03-31", "2021-03-31"]


def test_write_if_nonempty(spark):
    wrote = []
    assert files.write_if_nonempty(spark.range(0), wrote.append) is False
    assert files.write_if_nonempty(spark.range(2), lambda df: wrote.append(df.count())) is True
    assert wrote == [2]


def test_unique_dimension_outer_joins_match_plain_joins(spark):
    from tidewater.operators.relational import join_unique_dimension

    purchases, customers, _ = star(spark)
    for how in ("inner", "left", "right", "full"):
        plain = join_keep_keys(purchases, customers, "customer_id", "customer_id", how, "p_id", "c_id")
        rewritten = join_unique_dimension(purchases, customers, "customer_id", "customer_id", how, "p_id", "c_id")
        assert rewritten.columns == plain.columns
        assert sorted(map(tuple, rewritten.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_cluster_settings_scale_with_cores():
    from tidewater.session import cluster_settings

    assert cluster_settings(8000)["spark.sql.shuffle.partitions"] == "24000"
    assert cluster_settings(8)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_settings(8)["spark.sql.adaptive.enabled"] == "true"


def test_running_mean_continues_from_carried_totals(spark):
    rows = [("a", 10, 1), ("a", None, 2), ("b", 4, 3), ("a", 20, 4)]
    df = spark.createDataFrame(rows, "k string, v int, t int")
    start = spark.createDataFrame([("a", 30, 2)], "k string, start_sum bigint, start_count bigint")
    got = {r.t: r.m for r in running_mean(df, "k", "v", ["t"], "m", partitions=2, start=start).collect()}
    assert got == {1: 40 / 3, 2: 40 / 3, 3: 4.0, 4: 15.0}
