"""Column profiles against counts of every column by itself."""

from __future__ import annotations

from tidewater.plans import catalog


def test_profiles_of_odd_values(spark):
    rows = [("a", 0.0, b"x", True), ("a", -0.0, b"", None), ("A", float("nan"), b"x", None), ("", float("nan"), None, None),
            ("   \n", 1.5, None, None), ("a ", None, None, None), (None, None, None, None), (None, None, None, None)]
    table = spark.createDataFrame(rows, "`text of.it` string, number double, bytes binary, flag boolean")
    got = {r.column_name: tuple(r)[2:] for r in catalog.profile_columns(table, "t").collect()}
    assert got == {"text of.it": (8, 2, 2, 5, 2), "number": (8, 3, None, 3, 2), "bytes": (8, 5, None, 2, 2), "flag": (8, 7, None, 1, 1)}
    empty = catalog.profile_columns(table.limit(0), "t").collect()
    assert len(empty) == 4 and {tuple(r)[2:] for r in empty} == {(0, 0, 0, 0, 0), (0, 0, None, 0, 0)}


def test_profiles_of_the_raw_tables(spark, tables, duck_tables):
    got = {tuple(r)[:2]: (r.rows, r.nulls, r.distinct_values, r.most_frequent_rows) for r in catalog.run_catalog_column_profiles(spark, tables).collect()}
    expected = {}
    for table in catalog.RAW_TABLES:
        for column, *_ in duck_tables.execute(f"DESCRIBE {table}").fetchall():
            expected[table, column] = duck_tables.execute(f"""
                SELECT SUM(n)::BIGINT, COALESCE(SUM(n) FILTER (WHERE v IS NULL), 0)::BIGINT, COUNT(v), COALESCE(MAX(n) FILTER (WHERE v IS NOT NULL), 0)
                FROM (SELECT "{column}" AS v, COUNT(*) AS n FROM {table} GROUP BY 1)""").fetchone()
    assert got == expected
