"""Mix sources to target weights, by exact word budgets.

Each document gets a key from a hash of its id.  Within its source, documents
are sorted by that key in ranges of equal width; totals of the ranges and
running sums inside them give every document its position in words.  The source
is taken whole as often as its budget allows, and once more up to the exact word
where the budget ends.  Everything is a DataFrame expression, and no source is
ever in one task: a hot one spreads over all its ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import saved
from tidewater.llm.words import WORD

SPACE = r"[\x20\x09-\x0D]*"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null last,
    take the weights in turn and split ``share`` times the words of all.  None gets
    more than ``most`` times its size; what is cut off goes to the others by weight.
    One row for each source is sorted in one task, never documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights)))
    limit = most * F.col("source_size")
    # Sources that reach their limit come first in this order.  At each source, "level" is what
    # a weight of 1 is worth if exactly the sources before it are cut at their limits.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything)
    cut = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    leveled = weighed.withColumn("level", (budget - cut) / F.sum("weight").over(after))
    free = F.when(F.col("level") * F.col("weight") < limit, F.col("level"))
    level = F.first(free, ignorenulls=True).over(everything)
    return leveled.select("source", "source_size",
                          F.coalesce(F.least(limit, level * F.col("weight")), limit).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17,
                ranges: int = 4096) -> DataFrame:
    """What a mix takes of each document: (doc_id, source, size, source_size, target, taken).

    ``size`` counts the words of the text (null: 0), ``taken`` the words that the mix
    takes, repeats included; the sums of a source's ``taken`` is its target, rounded
    to a whole word.  The same input and ``seed`` give the same mix.  Rows that repeat
    an id get neighbouring positions; a null id is an id.  Sources without words take
    none, and an empty table gives an empty result.
    """
    sized = saved(documents.select(
        F.col(doc_id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    # A text that tells null from every name, so that plain equality joins apply.
    of = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    targets = source_targets(sized, weights, share, most).select(of.alias("of"), "source_size", "target")
    key = F.xxhash64(F.lit(seed), F.col("id"))
    keyed = sized.withColumns({"of": of, "key": key}).withColumn(
        "range", F.pmod(F.shiftrightunsigned("key", 40), F.lit(ranges)))
    by_range = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("of", "range").agg(F.sum("size").alias("words"))
              .withColumn("start", F.coalesce(F.sum("words").over(by_range), F.lit(0))).drop("words")
              .join(targets, "of"))
    inside = Window.partitionBy("of", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.join(starts, ["of", "range"]).withColumn(
        "before", F.col("start") + F.sum("size").over(inside) - F.col("size"))
    words = F.round("target").cast("long")
    times = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    part = F.greatest(F.lit(0), F.least("size", words - times * F.col("source_size") - F.col("before")))
    return placed.select(F.col("id").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target",
                         (times * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    n_chars: str | None = None, **mix) -> DataFrame:
    """The mixed corpus itself: ``documents`` with rows repeated, left out or cut by the mix.

    A document taken twice is there twice.  The one document at the end of a source's
    budget keeps its first words, with their white space; ``n_chars`` names a column that
    is then set to its new length.  ``doc_id`` must be unique.  Texts without words have
    nothing to take and are left out.
    """
    plan = mix_sources(documents, doc_id=doc_id, text=text, source=source, **mix).where("taken > 0")
    piece = F.explode(F.filter(F.array(*[F.least("size", F.col("taken") - k * F.col("size"))
                                         for k in range(int(-(-mix.get("most", 2.0) // 1)))]), lambda x: x > 0))
    pieces = plan.select(F.col(doc_id).alias("_mixed"), F.col("size").alias("_size"), piece.alias("_words"))
    start = F.array_join(F.slice(F.regexp_extract_all(F.col(text), F.lit(SPACE + WORD), F.lit(0)), 1,
                                 F.col("_words").cast("int")), "")
    whole = F.col("_words") == F.col("_size")
    out = documents.join(pieces, documents[doc_id] == F.col("_mixed"))
    new = {text: F.when(whole, F.col(text)).otherwise(start)}
    out = out.withColumns(new)
    if n_chars:
        out = out.withColumn(n_chars, F.when(whole, F.col(n_chars)).otherwise(F.length(text)))
    return out.select(*documents.columns)
