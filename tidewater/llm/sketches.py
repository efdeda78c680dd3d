"""Fingerprints of documents that tell how far two versions differ.

A text is a set of paragraph digests, kept in an invertible Bloom lookup table: three
rows of cells, where each digest is added to one cell of every row.  A cell holds a
count, the digests and their checks, both combined by exclusive or.  Subtracting
the cells of two versions cancels what they share; cells left with a single digest give
it away, which frees others, until all differing digests are known.  If some cells
stay tangled, larger tables are tried.

All steps are DataFrame expressions.  Long texts are handled in parts of few
digests, so the work grows in proportion to the number of paragraphs.

A fingerprint holds, for each part, the smallest table that gives away all of its digests.
Two fingerprints are thus enough to compute the likeness of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import saved

#: Cells in a row of the tables, tried in this order: powers of two from 4 to 64.
WIDTHS = (4, 8, 16, 32, 64)
#: Digests in a part of a text or a comparison, about.
PART = 6


def paragraph_digests(text: Column) -> Column:
    """Digests of the different lines of a text; null counts as empty."""
    return F.array_distinct(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.xxhash64(line)))


def _in_cell(digest: Column, cell: Column, width: int) -> Column:
    """Whether a digest belongs to a cell, numbered through all three rows.

    Every row of every width has bits of the digest to itself, so digests that
    meet in all rows of one table part in the next.
    """
    bits = width.bit_length() - 1
    used = 3 * sum(range(2, bits))
    row = F.floor(cell / width).cast("int")
    return F.pmod(F.call_function("shiftrightunsigned", digest, row * bits + used), F.lit(width)) == cell % width


def _combined(digests: Column, value) -> Column:
    return F.aggregate(digests, F.lit(0).cast("long"), lambda out, x: out.bitwiseXOR(value(x)))


def cells(digests: Column, width: int) -> Column:
    """The lookup table of some digests: array of (n, ids, checks)."""
    def cell(at: Column) -> Column:
        return _bound(F.filter(digests, lambda x: _in_cell(x, at, width)), lambda held: F.struct(
            F.size(held).alias("n"), _combined(held, lambda x: x).alias("ids"), _combined(held, F.xxhash64).alias("checks")))
    return F.transform(F.sequence(F.lit(0), F.lit(3 * width - 1)), cell)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def table_text(digests: Column) -> Column:
    """The smallest table that gives away all of some digests, as text.

    Cells are ``count:digests:checks`` with hexadecimal digits, empty ones ``-``.
    """
    none = F.array().cast("array<bigint>")
    tables = [F.when(differing(digests, none, w).isNotNull(), cells(digests, w)) for w in WIDTHS[:-1]]
    return F.array_join(F.transform(F.coalesce(*tables, cells(digests, WIDTHS[-1])), lambda c: F.when(c["n"] == 0, "-").otherwise(
        F.concat_ws(":", c["n"], F.hex(c["ids"]), F.hex(c["checks"])))), " ")


def fingerprints(texts: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Fingerprints of some columns of digests: (key, *names).

    The tables of all parts in order, with ``;`` between them.  Equal sets of digests have
    equal fingerprints.  Rows are dealt by key once; both groupings keep to that.
    """
    versions = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("digests")) for name in names]))
    items = texts.select(key, *names).repartition(key).select(key, versions.alias("version")).select(
        key, "version.name", (F.floor(F.size("version.digests") / PART) + 1).alias("parts"), F.explode("version.digests").alias("digest"))
    tables = items.groupBy(key, "name", _part("digest", "parts").alias("part")).agg(table_text(F.collect_list("digest")).alias("table"))
    whole = lambda name: F.array_join(F.transform(F.array_sort(F.collect_list(
        F.when(F.col("name") == name, F.struct("part", "table")))), lambda x: x["table"]), ";")
    return tables.groupBy(key).agg(*[whole(name).alias(name) for name in names])


def _part(digest: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("part"), digest), parts)


def differing(left: Column, right: Column, width: int) -> Column:
    """Digests that one side has and the other lacks, or null if the table is too small for them."""
    table = F.zip_with(cells(left, width), cells(right, width), lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["ids"].bitwiseXOR(b["ids"]).alias("ids"), a["checks"].bitwiseXOR(b["checks"]).alias("checks")))
    none = F.array().cast("array<struct<n:int,ids:bigint>>")

    def peel(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.transform(
            F.filter(state["table"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["ids"]) == c["checks"])),
            lambda c: F.struct(c["n"].alias("n"), c["ids"].alias("ids"))))

        def without(found: Column) -> Column:
            def rest(c: Column, at: Column) -> Column:
                return _bound(F.filter(found, lambda x: _in_cell(x["ids"], at, width)), lambda held: F.struct(
                    (c["n"] - F.aggregate(held, F.lit(0), lambda out, x: out + x["n"])).alias("n"),
                    c["ids"].bitwiseXOR(_combined(held, lambda x: x["ids"])).alias("ids"),
                    c["checks"].bitwiseXOR(_combined(held, lambda x: F.xxhash64(x["ids"]))).alias("checks")))
            return F.when(F.size(found) == 0, state).otherwise(
                F.struct(F.transform(state["table"], rest).alias("table"), F.concat(state["found"], found).alias("found")))
        return _bound(single, without)

    turns = F.least(F.lit(2 * width), F.size(left) + F.size(right))
    done = F.aggregate(F.sequence(F.lit(1), turns), F.struct(table.alias("table"), none.alias("found")), peel)
    tangled = lambda state: F.exists(state["table"], lambda c: (c["n"] != 0) | (c["ids"] != 0) | (c["checks"] != 0))
    return _bound(done, lambda state: F.when(~tangled(state), F.transform(state["found"], lambda x: x["ids"])))


def likeness(pairs: DataFrame, keys: list[str], left: str, right: str) -> DataFrame:
    """Shared share of two digest arrays for each row: (*keys, likeness), 1 for equal sets.

    ``keys`` identify a row.  Digests that no table gives away, less than one part in a
    billion, are compared directly.
    """
    parts = F.floor((F.size(left) + F.size(right)) / PART).cast("int") + 1
    item = lambda name, side: F.transform(name, lambda x: F.struct(F.lit(side).alias("side"), x.alias("digest")))
    items = pairs.select(*keys, parts.alias("parts"), F.explode(F.concat(item(left, 0), item(right, 1))).alias("item"))
    of = lambda side: F.collect_list(F.when(F.col("item.side") == side, F.col("item.digest")))
    part = items.groupBy(*keys, _part("item.digest", "parts").alias("part")).agg(
        of(0).alias("left"), of(1).alias("right"))
    direct = F.concat(F.array_except("left", "right"), F.array_except("right", "left"))
    different = F.size(F.coalesce(*[differing(F.col("left"), F.col("right"), w) for w in WIDTHS], direct))
    sums = part.select(*keys, (F.size("left") + F.size("right")).alias("n"), different.alias("different")).groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("different").alias("different"))
    return sums.select(*keys, ((F.col("n") - F.col("different")) / (F.col("n") + F.col("different"))).alias("likeness"))


def next_ids(documents: DataFrame, doc_id: str) -> DataFrame:
    """The next id in descending order, after the smallest the largest: (id, next_id).

    Ids are sorted in ranges, one to a task; only the largest id of each range is compared over ranges.
    """
    ranged = saved(documents.select(F.col(doc_id).alias("id")).where("id is not null").distinct().repartitionByRange("id")
                   .withColumn("range", F.spark_partition_id()), "id-ranges")
    order = Window.orderBy("range")
    ends = ranged.groupBy("range").agg(F.max("id").alias("largest"))
    before = ends.select("range", F.coalesce(
        F.lag("largest").over(order), F.last("largest").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("wrap"))
    own = F.lag("id").over(Window.partitionBy("range").orderBy("id"))
    return ranged.withColumn("own", own).join(F.broadcast(before), "range").select("id", F.coalesce("own", "wrap").alias("next_id"))


def compare_with_edits(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and a version of it whose second half comes from the next document.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next).  The edited text has the last half of its characters replaced by the first as
    many of the next text in descending order of ids.  Nulls are empty texts.  Ids must
    be unique; rows without an id are left out.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    after = next_ids(documents, doc_id)
    half = F.floor(F.length("text") / 2).cast("int")
    halves = texts.join(after, "id").select(F.col("next_id"), F.col("id").alias("of"), half.alias("half"))
    heads = halves.join(texts, F.col("next_id") == F.col("id")).select(
        "of", F.substring("text", F.lit(1), F.col("half")).alias("head"), paragraph_digests(F.col("text")).alias("next"))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.col("head"))
    versions = texts.join(heads, F.col("id") == F.col("of")).withColumn("edited", edited)
    facts = saved(versions.select(
        "id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("edited"), "next"), "paragraphs")
    compared = facts.select("id", "own", F.explode(F.array(
        F.struct(F.lit("near_edited").alias("name"), F.col("edited").alias("other")),
        F.struct(F.lit("near_next").alias("name"), F.col("next").alias("other")))).alias("version")).select("id", "own", "version.*")
    near = likeness(compared, ["id", "name"], "own", "other").groupBy("id").agg(
        *[F.max(F.when(F.col("name") == name, F.col("likeness"))).alias(name) for name in ("near_edited", "near_next")])
    prints = fingerprints(facts, "id", ["own", "edited"])
    return facts.select("id", "n_chars", "edited_sha256").join(near, "id").join(prints, "id").select(
        F.col("id").alias(doc_id), "n_chars", "edited_sha256", F.col("own").alias("fingerprint"),
        F.col("edited").alias("edited_fingerprint"), "near_edited", "near_next")
