"""Pack tokenized documents into fixed windows: concatenate and cut.

Tasks tokenize their documents once, keep the ids in a table, and note where
each document begins in the task's own run of tokens.  Prefix sums over the
tasks' totals turn that into places in one long sequence over all documents,
which is cut every ``window`` tokens.  Only the last window can be short.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.scratch import saved

#: How byte-level BPE vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without two white-space characters in a row; it needs no look-ahead and is faster.
SPLIT_SINGLE = SPLIT.replace(r"|\s+(?!\S)", "")
SPACE_RUN = re.compile(r"\s\s")
#: White space so long that the pattern runs out of memory on it.
LONG_SPACE_RUN = re.compile(r"(?<!\s)\s{10000}")


class Encoder:
    """Ids of a byte-level BPE from its ``tokenizers`` definition, as little-endian 32-bit integers."""

    def __init__(self, definition: str) -> None:
        parsed, self.definition = json.loads(definition), definition
        # Vocabularies write bytes as letters: printable ones as themselves, the others from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {
            chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", ())}
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if token not in self.special}
        self.general = tiktoken.Encoding("general", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.single = tiktoken.Encoding("single", pat_str=SPLIT_SINGLE, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def patient(self) -> Tokenizer:
        """Gives the same ids for any text, but takes longer."""
        return Tokenizer.from_str(self.definition)

    def __call__(self, text: str) -> bytes:
        run = SPACE_RUN.search(text)
        if run and LONG_SPACE_RUN.search(text):
            ids = self.patient.encode(text, add_special_tokens=False).ids
        elif any(s in text for s in self.special):
            ids = self.general.encode(text, allowed_special="all")
        else:
            ids = (self.general if run else self.single).encode_ordinary(text)
        return array("I", ids).tobytes()


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of each document, closed by ``end_id``: (doc_id, run, start, n, ids).

    ``start`` counts the tokens before the document in the task's ``run``.  Nulls are
    empty texts.  The definition of the tokenizer (a ``tokenizers`` JSON file) travels with the job, so only the
    Spark driver needs the file.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, run int, start long, n long, ids binary"
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, run, at = Encoder(definition), TaskContext.get().partitionId(), 0
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                ids = [encoder(t or "") + end for t in batch.column("text").to_pylist()]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                start = at + np.cumsum(n) - n
                at += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(len(n), run, np.int32)), pa.array(start), pa.array(n),
                     pa.array(ids, pa.binary())], ["doc_id", "run", "start", "n", "ids"])

    return saved(chosen.mapInArrow(encode, schema), "token-runs")


def pack(documents: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pieces of documents in windows: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` are little-endian 32-bit integers; ``start`` is the piece's place in its
    document and ``offset`` that in its sequence.  Every token, the closing one
    included, lies in exactly one piece, and only the last sequence may be shorter than
    ``window``.  Null and empty texts hold the closing token alone; repeated rows are
    packed as often as they occur; an empty table gives no pieces.
    """
    runs = tokenize(documents, tokenizer_file, end_id, doc_id, text)
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that tokenized, so small whatever the corpus.
    starts = runs.groupBy("run").agg(F.sum("n").alias("tokens")).select(
        "run", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("run_start"))
    placed = runs.join(F.broadcast(starts), "run").withColumn("at", F.col("run_start") + F.col("start"))
    first, last = F.floor(F.col("at") / window), F.floor((F.col("at") + F.col("n") - 1) / window)
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.greatest("at", F.col("sequence_id") * window)
    length = F.least(F.col("at") + F.col("n"), (F.col("sequence_id") + 1) * window) - begin
    return cut.select(
        F.col("doc_id").alias(doc_id), (begin - F.col("at")).alias("start"), length.alias("length"),
        F.substring("ids", ((begin - F.col("at")) * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
        F.col("n").alias("doc_tokens"), "sequence_id", (begin - F.col("sequence_id") * window).alias("offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole windows from the pieces of ``pack``: (sequence_id, length, ids)."""
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("parts")).select(
        "sequence_id", "length",
        F.aggregate("parts", F.lit(b""), lambda out, part: F.concat(out, part["ids"])).alias("ids"))
