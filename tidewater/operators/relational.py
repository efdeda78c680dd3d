"""Joins with explicit key handling and ranked top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def join_keep_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str,
                   left_key_as: str, right_key_as: str) -> DataFrame:
    """Equi-join that keeps both key columns under distinct names.

    NULL keys never match.  ``how`` is any Spark join type; ``outer``,
    ``full`` and ``fullouter`` are synonyms.
    """
    lhs = left.withColumnRenamed(left_key, left_key_as)
    rhs = right.withColumnRenamed(right_key, right_key_as)
    return lhs.join(rhs, lhs[left_key_as] == rhs[right_key_as], how)


def ranked_top(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank column in front.

    ``orderBy().limit(n)`` plans as a bounded top-k (every task keeps ``n``
    rows), so the final single-partition ranking sees only ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), *df.columns)


def join_unique_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str,
                          fact_key_as: str, dim_key_as: str) -> DataFrame:
    """Equi-join a fact table to a dimension whose key is unique, keeping both keys.

    ``inner`` and ``left`` are plain joins, which adaptive execution can split
    when one fact key is very common.  ``right`` and ``full`` outer joins
    cannot split the fact side, so they are written as the inner (or left)
    join plus the dimension rows that no fact matches; those come from an
    anti-join against the *distinct* fact keys, which a hot key cannot skew.
    Relies on the dimension key being unique.
    """
    how = {"outer": "full", "fullouter": "full", "full_outer": "full", "right_outer": "right",
           "left_outer": "left"}.get(how, how)
    if how not in ("right", "full"):
        return join_keep_keys(fact, dim, fact_key, dim_key, how, fact_key_as, dim_key_as)
    matched = join_keep_keys(fact, dim, fact_key, dim_key, "inner" if how == "right" else "left",
                             fact_key_as, dim_key_as)
    fact_keys = fact.select(F.col(fact_key).alias(dim_key)).where(F.col(dim_key).isNotNull()).distinct()
    unmatched = dim.join(fact_keys, dim_key, "left_anti").withColumnRenamed(dim_key, dim_key_as)
    fact_cols = [F.lit(None).cast(f.dataType).alias(fact_key_as if f.name == fact_key else f.name)
                 for f in fact.schema.fields]
    return matched.unionByName(unmatched.select(*fact_cols, *unmatched.columns))
