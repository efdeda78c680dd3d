"""Connected groups of links, found by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: (id, component).

    ``links`` has ``a`` and ``b``.  Links are re-hung in alternating steps, to the
    smallest neighbour from larger ids and then from smaller ones, until every group is
    a star around its smallest id.  This takes few steps even for long chains, and a
    hub with very many links is combined before it is shuffled.  Ids without a link to
    another id are left out.
    """
    stars = saved(_pointed(links.select(F.col("a").alias("id"), F.col("b").alias("to"))), "links")
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select("id", F.col("to").alias("component"))
        seen = now
        both = stars.union(stars.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        large = _pointed(both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")))
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id").select(F.explode(F.array(
            F.struct("id", F.col("least").alias("to")), F.struct(F.col("to").alias("id"), F.col("least").alias("to")))).alias("link"))
        stars = saved(_pointed(small.select("link.id", "link.to")), "links")


def _pointed(links: DataFrame) -> DataFrame:
    """Different links, each from its larger to its smaller id, without loops."""
    return links.where("id != to").select(F.greatest("id", "to").alias("id"), F.least("id", "to").alias("to")).distinct()
