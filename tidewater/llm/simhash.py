"""Group near copies of documents by SimHash fingerprints that differ in a few bits.

A fingerprint bit is set if it is set in over half the hashes of the text's word
shingles.  Each fingerprint becomes a point: the number of set bits in each of its
32 segments.  Points are never farther apart, by the sum of their differences, than the
fingerprints are in bits.  So two fingerprints that differ in two bits at most have
points within two steps, and some cell of the grid within one step of both.  Every
fingerprint visits the cells within one step of its point; those that meet no other
fingerprint there are done.

The others are compared exactly, without forming pairs.  Two fingerprints differ in two
bits at most if and only if both become the same value by changing one bit or none.
They are grouped by those 65 values each, and no group can hold more than 65 of them,
however many near copies a text has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.scratch import saved

SEED = 42
SEGMENTS, SEGMENT_BITS = 32, 2
#: Shingles whose bits are counted at once.
CHUNK = 1 << 14


def fingerprint(text: str | None, k: int = 3) -> int:
    """SimHash over the ``k``-word shingles, repeats included, of the text in lower case (A to Z only).

    A text with fewer words has all of them as its one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = [0, *(end[:-1] + 1).tolist()]
    end = end[min(k, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for low in range(0, len(end), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(start[low:low + CHUNK], end[low:low + CHUNK], strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(end), bitorder="little").view("<u8")[0])


def _visited_cells(values: DataFrame) -> DataFrame:
    """The cell of each fingerprint's point and those one step away: (value, cell).

    A cell is the counts of all segments, packed into a long: each has one of ``SEGMENT_BITS + 1`` values.
    """
    count = lambda shift: F.bit_count(F.expr(f"shiftrightunsigned(value, {shift})").bitwiseAND((1 << SEGMENT_BITS) - 1))
    units = [(SEGMENT_BITS + 1)**s for s in range(SEGMENTS)]
    point = sum((count(SEGMENT_BITS * s).cast("long") * unit for s, unit in enumerate(units)), F.lit(0).cast("long"))
    moves = values.select("value", point.alias("point")).select(
        "value", "point", F.explode(F.sequence(F.lit(-SEGMENTS), F.lit(SEGMENTS))).alias("step"))
    held = count(f"{SEGMENT_BITS} * (abs(step) - 1)")
    unit = F.element_at(F.array(*(F.lit(u).cast("long") for u in units)), F.greatest(F.abs("step"), F.lit(1)))
    return moves.select("value", F.when(F.col("step") == 0, F.col("point")).when(
        (F.col("step") > 0) & (held < SEGMENT_BITS), F.col("point") + unit).when(
        (F.col("step") < 0) & (held > 0), F.col("point") - unit).alias("cell")).where("cell is not null")


def _links(values: DataFrame) -> DataFrame:
    """Links between fingerprints that differ in two bits at most: (a, b).

    ``values`` has each fingerprint once.  The links of a group of close fingerprints are
    a star around its smallest one.
    """
    visits = _visited_cells(values)
    shared = visits.groupBy("cell").agg(F.count("*").alias("met")).where("met > 1").select("cell")
    near = visits.join(shared, "cell", "left_semi").select("value").distinct()
    changes = near.select("value", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit"))
    groups = changes.groupBy(F.expr("if(bit = 64, value, value ^ shiftleft(1L, bit))").alias("changed")).agg(
        F.sort_array(F.collect_list("value")).alias("close")).where("size(close) > 1")
    return groups.select(F.col("close")[0].alias("a"), F.explode(F.slice("close", 2, 64)).alias("b")).distinct()


def group_by_simhash(documents: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint and group of each document: (doc_id, fingerprint, component_id).

    Documents are linked if their fingerprints differ in two bits at most;
    ``component_id`` is the smallest id reachable by links.  Nulls and texts without words
    have fingerprint 0, which is linked like any other.  Ids are whole numbers; every row
    is judged for itself, also where rows repeat an id or have none.
    """
    hashed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="uint64").astype("int64"), "long")
    sketches = saved(documents.select(F.col(doc_id).cast("long").alias("id"), hashed(F.col(text)).alias("value")), "fingerprints")
    classes = saved(sketches.groupBy("value").agg(F.min("id").alias("id")), "fingerprint-classes")
    linked = components(_links(classes.select("value"))).withColumnRenamed("id", "value")
    placed = saved(classes.join(linked, "value", "left").withColumn("component", F.coalesce("component", "value")), "fingerprint-groups")
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    # Saved, so that a fingerprint that very many documents have can be dealt to several tasks.
    named = saved(placed.select("value", "component").join(smallest, "component").select("value", "component_id"), "fingerprint-names")
    return sketches.join(named, "value").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
