"""Group near copies of documents: SuperMinHash, banding, rare shingles, verification, union-find.

A document is the set of its word shingles.  Every shingle puts a random value
on the slots of the signature in an order of its own: rank 0 plus a fraction on the
first slot, rank 1 plus a fraction on the next, and so on; a slot keeps the smallest.
The ranks of one shingle exclude each other, which makes estimates steadier than
independent hashes do, and a document is done as soon as every slot has a value that
no later rank can beat.

Documents with equal sets become one class.  Classes that agree on all slots of a
band meet in a bucket.  Buckets don't compare all pairs: the class that meets most others
is the hub of its buckets, and the rest are compared with it.  Where more than two meet,
the same happens again in buckets of two and of four bands, which hold ever closer
texts, each with hubs of their own.  Every compared pair is verified on its full sets.
Those of the closer buckets that still hold several groups then get new hubs, most often from their small
groups, which meet the classes of the other groups; this goes on until a turn finds no link.

That links large groups cheaply but not surely.  So at last classes of different groups
meet by their rarest shingles: two sets that are similar enough share one of the first
few in any common order of shingles.  Rare ones come first, so that few others meet.
Texts that share a template still do.  Each set therefore has a row of bits, each of which tells
whether the set has an odd number of the shingles dealt to it.  Two sets differ in at
least as many shingles as their rows do in bits, which rules out most pairs where they
meet, before anything is moved or compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.scratch import saved
from tidewater.llm.words import WordBlock, mix, run_hashes, word_blocks

#: A prime, so that every shingle's order of the slots is an affine map.
SLOTS = 127
BANDS, ROWS = 25, 5
#: Two to this power is the number of cells in which shingles are counted.
CELL_BITS = 20
#: Longs in a set's row of odd counts.
PARITY_LONGS = 16
_U = np.uint64


def shingle_sets(block: WordBlock, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text and the text's position in the block, sorted by both.

    A text with fewer than ``k`` words has its whole sequence as its one shingle.
    """
    run, at = block.windows(k)
    text = block.text_of(at)
    n = np.diff(block.first)
    short = np.flatnonzero((n > 0) & (n < k))
    whole = [run_hashes(block.word[block.first[i]:block.first[i + 1]], int(n[i]))[0] for i in short]
    run, text = np.concatenate([run, np.array(whole, _U)]), np.concatenate([text, short])
    order = np.lexsort((run, text))
    run, text = run[order], text[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    return run[new], text[new]


def signatures(run: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """SuperMinHash of ``n`` texts: the rank in the top byte and the fraction below."""
    out = np.full(n * SLOTS, np.iinfo(np.uint64).max, _U)
    shuffle = mix(run ^ _U(0x5851F42D4C957F2D))
    step, slot = (shuffle % _U(SLOTS - 1)).astype(np.int64) + 1, ((shuffle >> _U(32)) % _U(SLOTS)).astype(np.int64)
    for rank in range(SLOTS):
        value = (mix(run + _U(rank * 0x9E3779B97F4A7C15 % 2**64)) >> _U(8)) | _U(rank << 56)
        np.minimum.at(out, text * SLOTS + slot, value)
        open_texts = (out.reshape(n, SLOTS) >= _U((rank + 1) << 56)).any(axis=1)
        live = open_texts[text]
        if not live.any():
            break
        run, text, step = run[live], text[live], step[live]
        slot = (slot[live] + step) % SLOTS
    return out.reshape(n, SLOTS)


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band, taken with the ``bands - 1`` after it."""
    one = np.stack([run_hashes(mix(row), ROWS)[:BANDS * ROWS:ROWS] for row in signature]) if len(signature) else np.empty((0, BANDS), _U)
    key = mix(one + np.arange(BANDS, dtype=_U))
    out = key
    for k in range(1, bands):
        out = mix(out * _U(3) + np.roll(key, -k, axis=1))
    return out


def _cells(run: np.ndarray) -> np.ndarray:
    return (run >> _U(64 - CELL_BITS)).astype(np.int64)


def _frequencies(documents: DataFrame, k: int, lower: bool) -> np.ndarray:
    """In how many sets of all documents the shingles of each cell occur.  Rare ones come first where texts meet."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower):
                np.add.at(times, _cells(shingle_sets(block, k)[0]), 1)
        cell = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(times[cell])], ["cell", "times"])

    counted = documents.select("text").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    out = np.zeros(1 << CELL_BITS, np.uint32)
    out[counted["cell"].to_numpy()] = np.minimum(counted["times"].to_numpy(), np.iinfo(np.uint32).max)
    return out


def _rarest(run: np.ndarray, text: np.ndarray, size: np.ndarray, times: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each set, rare ones first, of which similar sets share one; and their number."""
    order = np.argsort((text.astype(np.int64) << 32) | times[_cells(run)], kind="stable")
    number = np.where(size > 0, size - -(-percent * size // 100) + 1, 0)
    first = np.cumsum(size) - size
    return run[order][np.arange(len(run)) - first[text] < number[text]], number


def _parities(run: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` sets, which of its 64 * ``PARITY_LONGS`` cells hold an odd number of shingles."""
    cells = 64 * PARITY_LONGS
    odd = np.bincount(text * cells + (mix(run) % _U(cells)).astype(np.int64), minlength=n * cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(documents: DataFrame, k: int, percent: int, lower: bool) -> DataFrame:
    """(id, n, sum_a, sum_b, rare, odd, near, nearer, nearest): size, digest, rarest shingles and odd counts of the set, and keys of its buckets."""
    times = _frequencies(documents, k, lower)
    keys = ("near", "nearer", "nearest")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower):
                run, text = shingle_sets(block, k)
                size = np.bincount(text, minlength=len(block.rows))
                has = np.flatnonzero(size)
                first = np.searchsorted(text, has)
                digest = [np.add.reduceat(mix(run ^ _U(salt)), first) if len(has) else run for salt in (1, 2)]
                signature = signatures(run, np.searchsorted(has, text), len(has))
                rare, number = _rarest(run, text, size, times, percent)
                ends = np.concatenate([[0], np.cumsum(number[has])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(block.rows.start + has)), pa.array(size[has]), *(pa.array(d.view(np.int64)) for d in digest),
                     pa.ListArray.from_arrays(ends, rare.view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, len(has) * PARITY_LONGS + 1, PARITY_LONGS, dtype=np.int32), _parities(run, np.searchsorted(has, text), len(has))),
                     *(pa.ListArray.from_arrays(np.arange(0, len(has) * BANDS + 1, BANDS, dtype=np.int32), _band_keys(signature, b).ravel().view(np.int64))
                       for b in (1, 2, 4))], ["id", "n", "sum_a", "sum_b", "rare", "odd", *keys])

    return documents.mapInArrow(sketch, "id long, n long, sum_a long, sum_b long, " + ", ".join(f"{c} array<long>" for c in ("rare", "odd", *keys)))


def _hub_pairs(entries: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each class with the hubs of its buckets: (a, b); and the buckets where several met: (key, id, n, met).

    ``entries`` has (id, n, key).  Pairs whose sizes rule out the similarity are left out.
    """
    met = entries.groupBy("key").agg(F.count("*").alias("met")).where("met > 1")
    shared = saved(entries.join(met, "key"), "buckets")
    central = shared.groupBy("id").agg(F.sum("met").alias("weight"))
    hubs = shared.join(central, "id").groupBy("key").agg(
        F.max(F.struct("weight", (-F.col("id")).alias("id"), "n")).alias("hub")).select(
        "key", (-F.col("hub.id")).alias("hub"), F.col("hub.n").alias("hub_n"))
    pairs = shared.join(hubs, "key").where(
        (F.col("id") != F.col("hub")) & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n")))
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")), shared


def _pairs_between_groups(buckets: DataFrame, groups: DataFrame, percent: int, turn: int) -> DataFrame:
    """One class of each bucket that holds several groups, with those of the bucket's other groups: (a, b).

    ``groups`` has (id, component) of linked classes.  Every ``turn`` draws other hubs, a
    group's chance falling with its size.
    """
    placed = buckets.join(groups, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("group"))
    draw = lambda *of: F.xxhash64(F.lit(turn), "key", *of)
    chance = (F.pmod(draw("group"), F.lit(1 << 30)) + 1) / float(1 << 30)
    hubs = placed.groupBy("key", "group").agg(F.count("*").alias("size"), F.min(F.struct(draw("id").alias("draw"), "id", "n")).alias("hub")).groupBy(
        "key").agg(F.min(F.struct((-F.log(chance) * F.col("size")).alias("draw"), "group", "hub")).alias("first"), F.count("*").alias("groups")).where(
        "groups > 1").select("key", F.col("first.group").alias("hub_group"), F.col("first.hub.id").alias("hub"), F.col("first.hub.n").alias("hub_n"))
    return placed.join(hubs, "key").where(
        (F.col("group") != F.col("hub_group")) & (100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _pairs_by_rare_shingles(entries: DataFrame, groups: DataFrame, odd: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that can be similar enough, by the rarest shingles that they share: (a, b).

    ``entries`` has (id, n, key) and ``odd`` has (id, odd).  Classes of a key's largest group
    only meet those outside of it, and pairs whose odd counts differ too much are left out at once.
    """
    placed = entries.join(groups, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("group"))
    largest = placed.groupBy("key", "group").agg(F.count("*").alias("size")).groupBy("key").agg(
        F.max_by("group", F.struct("size", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    mixed = saved(placed.join(largest.select("key", "largest"), "key").join(odd, "id"), "mixed-shingles")
    differing = " + ".join(f"bit_count(x.odd[{i}] ^ y.odd[{i}])" for i in range(PARITY_LONGS))
    x, y = mixed.where("group != largest").alias("x"), mixed.alias("y")
    met = x.join(y, F.expr(f"""x.key = y.key AND x.group != y.group AND (y.group = y.largest OR x.id < y.id)
                               AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)
                               AND {100 + percent} * ({differing}) <= {100 - percent} * (x.n + y.n)""")).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"),
        F.greatest("x.n", "y.n").alias("larger"), (F.col("x.n") + F.col("y.n")).alias("both"))
    # What two sets share besides is among the shingles of one of them that are not its rarest.
    return met.groupBy("a", "b", "larger", "both").agg(F.count("*").alias("common")).where(
        f"{100 + percent} * (common + ({percent} * larger + 99) div 100 - 1) >= {percent} * both").select("a", "b")


def _verified(pairs: DataFrame, documents: DataFrame, k: int, percent: int, lower: bool) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = documents.select("id", "text").join(compared, "id", "left_semi")
    joined = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
              .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"))

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for block in word_blocks(column, lower):
            run, text = shingle_sets(block, k)
            yield from np.split(run, np.searchsorted(text, np.arange(1, len(block.rows))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                alike = []
                for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    alike.append(100 * common >= percent * (len(x) + len(y) - common))
                yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def group_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80, lower: bool = True,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of each document: (doc_id, n_shingles, component_id, kept).

    Documents are linked if their sets share at least ``percent`` per cent of their union;
    ``component_id`` is the smallest id reachable by links, and only that document is
    ``kept``.  Nulls and texts without words have no shingles and no links.  Ids are
    whole numbers; rows that repeat an id share its group.  Rows without an id stay alone,
    kept, without a group.  No link is missed.
    """
    chosen = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = saved(_sketches(chosen.where("id is not null"), shingle_words, percent, lower), "sketches")
    alike = ["n", "sum_a", "sum_b"]
    # Saved, so that a text that very many documents have can be dealt to several tasks.
    classes = saved(sketches.groupBy(*alike).agg(F.min("id").alias("class")), "classes")
    members = sketches.select("id", *alike).join(classes, alike).select("id", "n", "class")
    # One row for each class, also where rows repeat an id.
    leaders = sketches.join(classes.select("class"), F.col("id") == F.col("class"), "left_semi").dropDuplicates(["id"])

    pairs, among, crowded, texts = None, leaders, None, None
    for keys in ("near", "nearer", "nearest"):
        found, buckets = _hub_pairs(among.select("id", "n", F.explode(keys).alias("key")), percent)
        pairs = found if pairs is None else pairs.union(found)
        if texts is None:  # of all that can be compared, so that the whole table is dealt out only once
            texts = saved(chosen.join(buckets.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")
        buckets = buckets.where("met > 2").select("key", "id", "n")
        among = leaders.join(buckets.select("id").distinct(), "id", "left_semi")
        if keys != "near":
            crowded = buckets if crowded is None else crowded.union(buckets)
    verified = lambda some: saved(_verified(some, texts, shingle_words, percent, lower), "verified")
    compared = saved(pairs.distinct(), "pairs")
    links, turn = verified(compared), 0
    while True:
        groups = components(links)
        turn += 1
        more = saved(_pairs_between_groups(crowded, groups, percent, turn).join(compared, ["a", "b"], "left_anti"), "pairs")
        found = verified(more)
        compared = compared.union(more)
        if found.isEmpty():
            break
        links = links.union(found)

    rare = leaders.select("id", "n", F.explode("rare").alias("key")).withColumn("met", F.count("*").over(Window.partitionBy("key")))
    rest = saved(_pairs_by_rare_shingles(saved(rare.where("met > 1").drop("met"), "rare-shingles"), groups, leaders.select("id", "odd"), percent).join(
        compared, ["a", "b"], "left_anti"), "pairs")
    apart = saved(rest.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(texts, "id", "left_anti"), "apart")
    texts = texts.union(saved(chosen.join(apart, "id", "left_semi").dropDuplicates(["id"]), "texts"))
    found = verified(rest)
    if not found.isEmpty():
        groups = components(links.union(found))

    grouped = members.join(groups.withColumnRenamed("id", "class"), "class", "left").select(
        "id", "n", F.coalesce("component", "class").alias("component")).distinct()
    own = F.coalesce("component", "id")
    return chosen.select("id").join(grouped, "id", "left").select(
        F.col("id").alias(doc_id), F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), own.alias("component_id"),
        F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"))
