"""The most frequent words of an endless text stream, in bounded memory.

Counting every word needs memory for every word ever seen.  Here at most ``COUNTERS``
words are remembered between batches.  A batch is counted exactly and added to them; if
too many words come together, the count of the first one too many is taken off all, and
those left with nothing are forgotten.  A word's count is then never too high, and too
low by at most the stream's words divided by the number of counters, however the
stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.plans.words import unicode_words
from tidewater.session import shared_root
from tidewater.streaming.carried import CarriedTable
from tidewater.streaming.runner import drain, latest_two_folders, read_latest_batch

#: The counts of words are too low by less than 0.0002 of all words.
COUNTERS = 5000
#: Words with at least this share of all are reported: none that lack 0.0008, and all that have 0.001.
REPORTED = 0.0008

COUNTS_SCHEMA = "word string, count bigint"


def add_words(remembered: DataFrame, words: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The counts after further words.  The row without a word counts all words of the stream."""
    counted = remembered.union(words.groupBy("word").count()).union(words.agg(F.lit(None).cast("string"), F.count("*"))).groupBy("word").agg(
        F.sum("count").alias("count")).checkpoint()
    most = counted.where("word is not null").orderBy(F.desc("count")).limit(counters + 1).agg(F.count("*").alias("n"), F.min("count").alias("least")).first()
    excess = most.least if most.n > counters else 0
    return counted.select("word", F.when(F.col("word").isNull(), F.col("count")).otherwise(F.col("count") - excess).alias("count")).where("word is null OR count > 0")


def trending(remembered: DataFrame, share: float = REPORTED) -> DataFrame:
    """Words with at least ``share`` of all words: (word, count, total_words)."""
    total = remembered.where("word is null").select(F.col("count").alias("total_words"))
    return remembered.where("word is not null").join(F.broadcast(total), F.col("count") >= share * F.col("total_words"))


def run_trending(lines: DataFrame, out: str, memory: str, checkpoint: str, counters: int = COUNTERS, share: float = REPORTED) -> DataFrame:
    """Drain the stream of lines (``value``); return the words that trend after the last batch."""
    spark = lines.sparkSession
    shared_root(spark)
    write, memory = latest_two_folders(out), CarriedTable(spark, memory, COUNTS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = add_words(memory.before(batch_id), unicode_words(batch), counters).checkpoint()
        memory.store(batch_id, counts)
        write(counts, batch_id)

    drain(lines.writeStream.foreachBatch(process), checkpoint)
    return trending(read_latest_batch(spark, out, StructType.fromDDL(COUNTS_SCHEMA)), share)
