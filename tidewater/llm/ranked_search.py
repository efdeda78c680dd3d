"""Ranked search of whole texts for many items at once, over an index divided by terms.

The index cuts the documents into slices of some thousand.  For each slice and term it
stores which documents hold the term, and how often.  Every term has an owner: the first
owns rare terms, the last the most common ones.  Items travel in bundles.  For each slice
a bundle visits one owner after the other and carries the scores of the documents found so
far; each owner adds the whole-number contributions of its terms.  As common terms come
last, few documents are carried along, yet every document with any of an item's terms is
scored in full.  The last owner hands over the best of each slice, and the best of those
are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import saved
from tidewater.llm.words import WordBlock, term_table, word_blocks

#: A slice ends with so many documents or postings (a term in a document).
SLICE_DOCUMENTS, SLICE_POSTINGS = 1 << 12, 1 << 22
#: Items that travel together.
BUNDLE = 64
#: Each owner but the last has the terms that at most this share of the documents hold.
OWNERS = (0.001, 0.02)

_INDEX = "slice long, term long, documents long, length long, at binary, times binary"
_SCORES = "bundle long, slice long, item long, at binary, score binary"


def _term_blocks(texts: pa.Array) -> Iterator[WordBlock]:
    """Terms are runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    spaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(term_table(digits=True)))
    yield from word_blocks(pa.LargeStringArray.from_buffers(len(texts), ends, spaced, offset=texts.offset))


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of whole texts, written once: (slice, term, documents, length, at, times).

    A row says which documents of a slice hold a term (``at``, 32-bit places in the slice)
    and how often (``times``, 32-bit).  One row of each slice has no term: its ``at`` holds
    64-bit document ids and its ``times`` 64-bit numbers of terms.  ``documents`` and
    ``length`` count the documents that hold the term, or any term, and their terms.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, lengths, postings, size = [], [], [], 0

        def rows() -> pa.RecordBatch:
            nonlocal ids, lengths, postings, size, number
            term, at, times = (np.concatenate(x) for x in zip(*postings, strict=True))
            order = np.argsort(term, kind="stable")
            term, at, times = term[order], at[order].astype("<i4"), times[order].astype("<i4")
            first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])[:len(term)])
            ends = np.append(first, len(term))
            cut = lambda values: [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            length = np.concatenate(lengths)
            of_terms = np.add.reduceat(times.astype(np.int64), first) if len(first) else np.empty(0, np.int64)
            out = pa.RecordBatch.from_arrays([
                pa.array(np.full(len(first) + 1, (part << 32) + number)), pa.array([None, *term[first].view(np.int64).tolist()], pa.int64()),
                pa.array(np.append(np.count_nonzero(length), np.diff(ends))), pa.array(np.append(length.sum(), of_terms)),
                pa.array([np.concatenate(ids).astype("<i8").tobytes(), *cut(at)], pa.binary()),
                pa.array([length.astype("<i8").tobytes(), *cut(times)], pa.binary())], ["slice", "term", "documents", "length", "at", "times"])
            ids, lengths, postings, size, number = [], [], [], 0, number + 1
            return out

        for batch in batches:
            for block in _term_blocks(batch.column("text")):
                held = sum(map(len, ids))
                length = np.diff(block.first)
                text = np.repeat(np.arange(len(length)), length)
                order = np.lexsort((block.word, text))
                word, text = block.word[order], text[order]
                new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])[:len(word)])
                ids.append(batch.column("id").slice(block.rows.start, len(block.rows)).to_numpy())
                lengths.append(length)
                postings.append((word[new], text[new] + held, np.diff(np.append(new, len(word)))))
                size += len(new)
                if held + len(length) >= SLICE_DOCUMENTS or size >= SLICE_POSTINGS:
                    yield rows()
        if ids:
            yield rows()

    chosen = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    return saved(chosen.mapInArrow(index, _INDEX), "term-index")


def _item_terms(items: DataFrame) -> DataFrame:
    """The different terms of each item: (item, term)."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _term_blocks(batch.column("text")):
                row = pa.array(block.rows.start + np.repeat(np.arange(len(block.rows)), np.diff(block.first)))
                yield pa.RecordBatch.from_arrays([batch.column("item").take(row), pa.array(block.word.view(np.int64))], ["item", "term"])

    return items.mapInArrow(terms, "item long, term long").distinct()


def _visit(scores: pa.Table, postings: pa.Table, documents: int, length: int, best: int | None) -> pa.Table:
    """Add an owner's terms to the scores of one bundle in one slice.

    The row of ``scores`` without an item has the ids and lengths of the slice's documents.
    With ``best``, only so many of the highest scores of each item are left, with ids.
    """
    read = lambda cell, kind: np.frombuffer(cell.as_buffer(), kind)
    alone = pc.index(pc.is_null(scores["item"]), True).as_py()
    ids, own = read(scores["at"][alone], "<i8"), read(scores["score"][alone], "<i8")
    factor = 10 + 90 * own * documents // max(length, 1)
    names = dict.fromkeys([i for i in scores["item"].to_pylist() if i is not None])
    names |= dict.fromkeys(i for some in postings["items"].to_pylist() for i in some)
    items = {name: k for k, name in enumerate(names)}
    sums = np.zeros((len(items), len(ids)), np.int64)
    for item, at, score in zip(scores["item"], scores["at"], scores["score"], strict=True):
        if item.is_valid:
            sums[items[item.as_py()], read(at, "<i4")] = read(score, "<i8")
    for weight, holders, at, times in zip(*(postings[c] for c in ("weight", "items", "at", "times")), strict=True):
        place, often = read(at, "<i4"), read(times, "<i4").astype(np.int64)
        part = weight.as_py() * (1_000_000_000 * often // (1000 * often + 8 * factor[place]))
        for item in holders.as_py():
            sums[items[item], place] += part
    out = [] if best else [(None, ids.tobytes(), own.tobytes())]
    for name, row in zip(items, sums, strict=True):
        found = np.flatnonzero(row)
        if best and len(found) > best:
            found = found[row[found] >= np.partition(row[found], -best)[-best]]
        if best:
            found = found[np.lexsort((ids[found], -row[found]))][:best]
        out.append((name, (ids[found] if best else found.astype("<i4")).tobytes(), row[found].tobytes()))
    name, at, score = zip(*out, strict=True) if out else ((), (), ())
    return pa.table([pa.array([scores["bundle"][0].as_py()] * len(out), pa.int64()), pa.array([scores["slice"][0].as_py()] * len(out), pa.int64()),
                     pa.array(name, pa.int64()), pa.array(at, pa.binary()), pa.array(score, pa.binary())], ["bundle", "slice", "item", "at", "score"])


def search(index: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: (item_id, rank, doc_id, score).

    A document scores, for each different term that it shares with the item, the term's
    weight times a part that grows with the term's occurrences there and falls with the
    document's length.  Rare terms weigh more.  Equal scores go by document id.  Documents without any of
    the terms are left out, and so are items without terms or without an id.  Rows that
    repeat an item id are one item with the terms of all.  Documents that repeat an id
    are ranked one by one.
    """
    terms = saved(_item_terms(items.select(F.col(item_id).cast("long").alias("item"), F.col(text).alias("text")).where("item is not null")), "item-terms")
    whole = index.where("term is null").agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("l")).first()
    travelling = terms.select("item").distinct()
    number_of_bundles = max(1, -(-travelling.count() // BUNDLE))
    bundles = travelling.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(number_of_bundles)))

    held = index.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("documents"))
    owner = F.lit(len(OWNERS))
    for number, share in reversed(list(enumerate(OWNERS))):
        owner = F.when(F.col("documents") <= share * whole.n, number).otherwise(owner)
    weighted = held.select("term", owner.alias("owner"), F.floor(1000 * F.ln(F.lit(2.0 * whole.n + 2) / (2 * F.col("documents") + 1))).alias("weight"))
    wanted = saved(terms.join(bundles, "item").join(weighted, "term").groupBy("bundle", "term", "owner", "weight").agg(
        F.collect_list("item").alias("items")), "wanted-terms")
    postings = saved(index.select("slice", "term", "at", "times").join(wanted, "term"), "wanted-postings")

    # Every bundle starts its way through a slice with the lengths of the documents.
    scores = index.where("term is null").select(
        F.explode(F.expr(f"sequence(0L, {number_of_bundles - 1}L)")).alias("bundle"), "slice",
        F.lit(None).cast("long").alias("item"), "at", F.col("times").alias("score"))
    visit = lambda best: lambda left, right: _visit(left, right, whole.n, whole.l, best)
    for number in range(len(OWNERS) + 1):
        scores = scores.groupBy("bundle", "slice").cogroup(postings.where(F.col("owner") == number).groupBy("bundle", "slice")).applyInArrow(
            visit(k if number == len(OWNERS) else None), _SCORES)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, at, score in zip(*(batch.column(c) for c in ("item", "at", "score")), strict=True):
                ids = np.frombuffer(at.as_buffer(), "<i8")
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(ids), pa.int64()), pa.array(ids),
                                                  pa.array(np.frombuffer(score.as_buffer(), "<i8"))], ["item", "doc_id", "score"])

    found = scores.mapInArrow(unpack, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_id), "rank", "doc_id", "score")
