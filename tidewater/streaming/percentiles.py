"""Price percentiles per furniture type, kept up to date over the order stream.

Every type has a KLL sketch of its prices.  Sketches have a bounded size, merge in any
order, and answer with a price that was really paid, whose rank is close to the one
asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.payloads import decode_orders
from tidewater.session import shared_root
from tidewater.streaming.carried import CarriedTable
from tidewater.streaming.runner import drain, per_batch_folders, read_batches, snapshot

#: Size of a sketch.  Ranks are off by less than 0.2 per cent with a confidence of 99 per cent.
SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SKETCHES_SCHEMA = "furniture string, prices bigint, sketch binary"
PERCENTILES_SCHEMA = "furniture string, prices bigint, " + ", ".join(f"{name} int" for name in QUANTILES)


def add_prices(sketches: DataFrame, orders: DataFrame) -> DataFrame:
    """The sketches after further orders: (furniture, prices, sketch)."""
    new = orders.groupBy("furniture").agg(F.count("price").alias("prices"), F.kll_sketch_agg_bigint(F.col("price").cast("long"), SKETCH_SIZE).alias("sketch"))
    return sketches.union(new).groupBy("furniture").agg(F.sum("prices").alias("prices"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def percentiles(sketches: DataFrame) -> DataFrame:
    """(furniture, prices, p50, p90, p99); a type without prices has none."""
    at = lambda q: F.when(F.col("prices") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))).cast("int")
    return sketches.select("furniture", "prices", *(at(q).alias(name) for name, q in QUANTILES.items()))


def run_live_percentiles(messages: DataFrame, out: str, memory: str, checkpoint: str, interval: str | None = "10 seconds") -> DataFrame:
    """Write the percentiles of the types that a batch has orders of, every ``interval``; return the current ones."""
    spark = messages.sparkSession
    shared_root(spark)
    write, memory = per_batch_folders(out), CarriedTable(spark, memory, SKETCHES_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        orders = decode_orders(batch, keep=()).select("furniture", "price").checkpoint()
        sketches = add_prices(memory.before(batch_id), orders).checkpoint()
        memory.store(batch_id, sketches)
        changed = orders.select(F.col("furniture").alias("changed")).distinct()
        write(percentiles(sketches.join(changed, F.col("furniture").eqNullSafe(F.col("changed")), "left_semi")), batch_id)

    drain(messages.writeStream.foreachBatch(process), checkpoint, processing_time=interval)
    return snapshot(read_batches(spark, out, StructType.fromDDL(PERCENTILES_SCHEMA)), ["furniture"])
