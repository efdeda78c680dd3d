"""How far the vocabularies of sources lie apart, language by language.

Corpora repeat many texts.  Equal texts of a language become one row that knows how often
each source has it, so that a text is split into terms only once; its terms then count
for every copy.  Sources are compared over the terms that they use.  All other terms
have the same share in a source, so their part of a sum is a product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import saved
from tidewater.llm.words import term_table

#: Texts are split about so many bytes at a time.
CHUNK_BYTES = 1 << 22

#: Share of a term in parts of 1,000,000,000, with two occurrences added for each term.
_SHARE = "1 + (CAST(1000000000 AS DECIMAL(10, 0)) * ({0} + 2)) div ({1} + 2 * terms)"


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(size):
        high = max(low + 1, int(np.searchsorted(size, (size[low - 1] if low else 0) + CHUNK_BYTES, side="right")))
        yield batch.slice(low, high - low)
        low = high


def _term_counts(batch: pa.RecordBatch, table: bytes) -> pa.RecordBatch:
    """Occurrences of the terms and the documents that hold them: (lang, source, term, times, documents)."""
    split = [text.as_buffer().to_pybytes().translate(table).split() for text in batch.column("text").cast(pa.binary())]
    coded = pa.array([term for terms in split for term in terms], pa.binary()).dictionary_encode()
    n = max(1, len(coded.dictionary))
    key, times = np.unique(np.repeat(np.arange(len(split)), list(map(len, split))) * n + coded.indices.to_numpy(), return_counts=True)
    text, term = np.divmod(key, n)

    # Every text counts for each of its sources.
    holders = [(lang, h["source"], h["copies"]) for lang, some in zip(batch.column("lang").to_pylist(), batch.column("holders").to_pylist(), strict=True) for h in some]
    first = batch.column("holders").offsets.to_numpy() - batch.column("holders").offsets[0].as_py()
    number = np.diff(first)[text]
    entry = np.repeat(np.arange(len(text)), number)
    holder = np.arange(len(entry)) - np.repeat(np.cumsum(number) - number, number) + first[text][entry]
    groups = list(dict.fromkeys(h[:2] for h in holders))
    place = {g: i for i, g in enumerate(groups)}
    group, copies = np.array([place[h[:2]] for h in holders], np.int64), np.array([h[2] for h in holders], np.int64)
    key = group[holder] * n + term[entry]
    order = np.argsort(key, kind="stable")
    key, begin = np.unique(key[order], return_index=True)
    total = lambda values: np.add.reduceat(values[order], begin) if len(begin) else values
    group, term = np.divmod(key, n)
    lang, source = (pa.array([g[i] for g in groups], pa.string()).take(pa.array(group)) for i in (0, 1))
    return pa.RecordBatch.from_arrays(
        [lang, source, coded.dictionary.take(pa.array(term)).cast(pa.string()),
         pa.array(total(copies[holder] * times[entry])), pa.array(total(copies[holder]))],
        ["lang", "source", "term", "times", "documents"])


def term_frequencies(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How often each source uses each term in each language: (lang, source, term, times, documents).

    Terms are runs of letters and characters beyond ASCII, with A to Z in lower case.  Nulls count as ''.
    """
    rows = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text")))).withColumn(
        "digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    holders = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies")).groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "copies")).alias("holders"))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    table = term_table(digits=False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                yield _term_counts(chunk, table)

    counted = texts.join(holders, ["lang", "digest"]).select("lang", "holders", "text").mapInArrow(
        count, "lang string, source string, term string, times long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))


def audit_sources(documents: DataFrame, least_documents: int = 10, top: int = 10,
                  lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Distances between the sources of each language and their most telling terms: (lang, source, part, item, value, rank).

    Only terms in at least ``least_documents`` documents of a language count there.  Of two
    shares p and q of a term, the distance is (p - q)^2 / (p + q), rounded down.  Rows with
    part ``pair`` sum it over all terms, for each other source of the language; rows with
    part ``term`` name up to ``top`` terms that the source uses more than the language does.
    Ranks start with the largest value; ties go by item.  Nulls count as ''.  A source
    without terms is compared like any other; an empty table gives no rows.
    """
    used = saved(term_frequencies(documents, lang, source, text), "term-frequencies")
    kept = used.groupBy("lang", "term").agg(F.sum("times").alias("lang_times"), F.sum("documents").alias("documents")).where(
        F.col("documents") >= least_documents).drop("documents")
    used = saved(used.select("lang", "source", "term", "times").join(kept, ["lang", "term"]), "kept-terms")

    sources = documents.select(F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source")).distinct()
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sources = saved(sources.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["terms", "lang_total", "total"]).withColumn(
        "unused", F.when(F.col("terms") > 0, F.expr(_SHARE.format("0", "total"))).otherwise(1)), "sources")
    shares = saved(used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "unused", F.expr(_SHARE.format("times", "total")).alias("share"),
        F.expr(_SHARE.format("lang_times", "lang_total")).alias("lang_share")), "shares")

    telling = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("share", "lang_share")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(_pair_distances(sources, shares)).union(ranked(telling).where(F.col("rank") <= top))


def _pair_distances(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of each source to each other one of its language, summed over all kept terms.

    The sum starts as if neither source used any term.  What one source uses corrects it
    for each of its different shares; what both use is corrected term by term.
    """
    x, y = sources.alias("x"), sources.alias("y")
    neither = x.join(y, F.expr("x.lang = y.lang AND x.source != y.source")).selectExpr(
        "x.lang", "x.source", "y.source AS item", f"x.terms * ({_distance('x.unused', 'y.unused')}) AS value")
    levels = shares.groupBy("lang", "source", "unused", "share").agg(F.count("*").alias("number")).alias("x")
    one = levels.join(y, F.expr("x.lang = y.lang AND x.source != y.source")).selectExpr(
        "x.lang", "x.source", "y.source AS item", f"x.number * ({_distance('x.share', 'y.unused')} - {_distance('x.unused', 'y.unused')}) AS value")
    x, y = shares.alias("x"), shares.alias("y")
    both = x.join(y, F.expr("x.lang = y.lang AND x.term = y.term AND x.source < y.source")).selectExpr(
        "x.lang", "x.source", "y.source AS item",
        f"{_distance('x.share', 'y.share')} - {_distance('x.share', 'y.unused')} - {_distance('x.unused', 'y.share')} + {_distance('x.unused', 'y.unused')} AS value")
    changes = one.union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    mirrored = changes.selectExpr("lang", "item AS source", "source AS item", "value")
    return neither.union(changes).union(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
