"""Remove passages that an earlier document has already: repeated-phrase automata.

A passage is repeated where ``length`` words in a row also start in a document with
a smaller id.  Documents are cut into blocks by ranges of their id:

1. every block sends the hashes of its different word runs to shards of the hash space;
2. a shard answers each block with those that an earlier block has too;
3. the block compiles phrases that cover its repeated runs into an Aho-Corasick
   automaton of its own and streams its documents through it to locate every
   occurrence.

A block sends a run once however often it occurs, and gets one answer, so a passage
found in a third of all documents costs no task more than any other.  Shards hold the runs of
several blocks, and empty messages are left out, so there are never more messages than runs.  Runs are
compared by 64-bit hashes: among ``n`` different runs, a false match has a
probability of about ``n * n / 2**65``.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.words import WordBlock, word_blocks

#: Column that holds a document's block on the way.
BLOCK = "_block"
#: Blocks whose runs fit in one shard.
BLOCKS_PER_SHARD = 8


def remove_repeats(documents: DataFrame, length: int = 13, doc_id: str = "doc_id", text: str = "text",
                   block_chars: int = 4_000_000) -> DataFrame:
    """``documents`` without repeated words, with ``n_words`` and ``n_removed``.

    The words go with the white space after them; a null text stays null and has no words.
    Ids are whole numbers.  Rows with equal ids don't repeat each other; null ids come
    after all others.  Columns that bear one of the two names are replaced.  Memory follows
    ``block_chars`` and the longest text.
    """
    documents = documents.drop("n_words", "n_removed")
    chars = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    shards = -(-blocks // BLOCKS_PER_SHARD)
    ids = documents.select(F.col(doc_id).cast("long").alias("id"))
    edges = np.array(ids.approxQuantile("id", [k / blocks for k in range(1, blocks)], 0.2 / blocks) if blocks > 1 else [])

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.fillna(np.inf).to_numpy(np.float64), side="right")).astype("int32")

    dealt = documents.withColumn(BLOCK, block_of(F.col(doc_id).cast("long")))

    def ask(table: pa.Table) -> pa.Table:
        runs = [b.windows(length)[0] for b in word_blocks(table[text])]
        seen = np.unique(np.concatenate(runs or [np.empty(0, np.uint64)]))
        # Hashes are sorted, so those of a shard lie together.
        cuts = np.searchsorted(seen, np.array([(k << 64) // shards for k in range(1, shards)], np.uint64))
        bounds = np.r_[0, cuts, len(seen)]
        filled = np.flatnonzero(np.diff(bounds))
        parts = [seen[bounds[k]:bounds[k + 1]].tobytes() for k in filled]
        return pa.table({"shard": pa.array(filled, pa.int32()), BLOCK: table[BLOCK].combine_chunks().take(pa.array(np.zeros(len(filled), int))),
                         "runs": pa.array(parts, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by(BLOCK)
        runs = [np.frombuffer(r, np.uint64) for r in table["runs"].to_pylist()]
        # The first of equal hashes comes from the earliest block.
        again = np.ones(sum(map(len, runs)), bool)
        again[np.unique(np.concatenate(runs), return_index=True)[1]] = False
        known = [r[k].tobytes() for r, k in zip(runs, np.split(again, np.cumsum([len(r) for r in runs])[:-1]), strict=True)]
        answers = pa.table({BLOCK: table[BLOCK], "known": pa.array(known, pa.binary())})
        return answers.filter(pc.greater(pc.binary_length(answers["known"]), 0))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.sort(np.frombuffer(b"".join(answers["known"].to_pylist()), np.uint64))
        table = table.sort_by(doc_id)
        kept, words, removed = _clean_block(table[doc_id], table[text], known, length)
        return (table.set_column(table.column_names.index(text), text, kept).drop_columns([BLOCK])
                .append_column("n_words", pa.array(words)).append_column("n_removed", pa.array(removed)))

    known = (dealt.groupBy(BLOCK).applyInArrow(ask, f"shard int, {BLOCK} int, runs binary")
             .groupBy("shard").applyInArrow(answer, f"{BLOCK} int, known binary"))
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return dealt.groupBy(BLOCK).cogroup(known.groupBy(BLOCK)).applyInArrow(clean, schema)


def _clean_block(doc_ids: pa.ChunkedArray, text: pa.ChunkedArray, known: np.ndarray,
                 length: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """What is left of each text, its words, and how many were removed.

    The block is in the order of its ids; ``known`` are the runs that earlier blocks have.
    """
    ids = doc_ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    parts = list(word_blocks(text))
    runs, texts, starts = [], [], []
    for part in parts:
        run, at = part.windows(length)
        runs.append(run)
        texts.append(part.rows.start + part.text_of(at))
        starts.append(at)
    run = np.concatenate(runs or [np.empty(0, np.uint64)])
    holder = ids[np.concatenate(texts or [np.empty(0, np.int64)])]
    _, first, same = np.unique(run, return_index=True, return_inverse=True)
    found = np.minimum(np.searchsorted(known, run), max(len(known) - 1, 0))
    earlier = known[found] == run if len(known) else np.zeros(len(run), bool)
    #: The id that a document must exceed to lose the run.
    origin = np.where(earlier, np.iinfo(np.int64).min, holder[first][same])
    repeated = origin < holder

    automaton, after = ahocorasick.Automaton(), 0
    for part, at in zip(parts, starts, strict=True):
        _add_phrases(automaton, part, at, repeated[after:after + len(at)], origin[after:after + len(at)], length)
        after += len(at)
    automaton.make_automaton()

    texts_with = np.unique(np.concatenate(texts)[repeated]) if len(run) else ()
    kept, words, removed = text.to_pylist(), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for part in parts:
        words[part.rows.start:part.rows.stop] = np.diff(part.first)
    part_of = np.searchsorted([p.rows.stop for p in parts], texts_with, side="right")
    for i, k in zip(texts_with, part_of, strict=True):
        lost = _located(automaton, kept[i], int(ids[i]), length)
        removed[i] = lost.sum()
        begin = parts[k].first[i - parts[k].rows.start]
        kept[i] = _without(kept[i].encode(), parts[k].start[begin:begin + len(lost)], lost)
    return pa.array(kept, pa.string()), words, removed


def _add_phrases(automaton: ahocorasick.Automaton, part: WordBlock, at: np.ndarray, repeated: np.ndarray,
                 origin: np.ndarray, length: int) -> None:
    """Add phrases that together cover all words of repeated runs: each ``length``-th of neighbouring runs, and the last."""
    chosen = np.flatnonzero(repeated)
    if not len(chosen):
        return
    at, origin = at[chosen], origin[chosen]
    # Runs of one text are neighbours if they begin one word apart.
    begins = np.r_[True, (np.diff(at) != 1) | (np.diff(part.text_of(at)) != 0)]
    group = np.flatnonzero(begins)
    place = np.arange(len(at)) - group[np.cumsum(begins) - 1]
    for k in np.flatnonzero((place % length == 0) | np.r_[begins[1:], True]):
        phrase = b" ".join(part.data[part.start[at[k]]:part.end[at[k] + length - 1]].tobytes().split())
        key = _padded(phrase)
        automaton.add_word(key, min(int(origin[k]), automaton.get(key, int(origin[k]))))


def _padded(words: bytes) -> str:
    """Bytes as characters, closed by spaces so that phrases match at whole words only."""
    return f" {words.decode('latin-1')} "


def _located(automaton: ahocorasick.Automaton, text: str, doc: int, length: int) -> np.ndarray:
    """Which words of a text lie in phrases that a smaller id than ``doc`` has."""
    words = text.encode().split()
    ends = np.cumsum([len(w) + 1 for w in words])
    last = np.searchsorted(ends, [end for end, origin in automaton.iter(_padded(b" ".join(words))) if origin < doc])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last - length + 1, 1)
    np.add.at(change, last + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _without(text: bytes, start: np.ndarray, lost: np.ndarray) -> str:
    """The text less the lost words, each with the white space after it."""
    flips = np.flatnonzero(np.diff(np.r_[False, lost, False]))
    places = np.append(start - start[0] + _lead(text), len(text))[flips].tolist()
    bounds = [0, *places, len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)).decode()


def _lead(text: bytes) -> int:
    """Bytes of white space before the first word."""
    return len(text) - len(text.lstrip())
