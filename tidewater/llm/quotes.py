"""Rebuild conversations from messages that quote each other.

Lines that start with ``>`` quote another message, ``> >`` one that it quoted, and so on.
Quoted passages are normalised and hashed, and sorted together with those that messages
wrote, so that each finds the last message that wrote it before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.scratch import saved

MARKS = r"^((?:[ \t]*>)*)"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", ""))


def _own_text(text: Column) -> Column:
    """The lines that quote nothing, without empty ones around them."""
    return F.regexp_replace(F.array_join(F.filter(F.split(text, "\n"), lambda x: _level(x) == 0), "\n"), r"^\s+|\s+$", "")


def _passages(lines: Column, level: int) -> Column:
    """What a message says at a level: (kind, level, passage), the surest kind first.

    Kind 0 is all of the level with the quotes one level above, kind 1 all of the level, and kind 2 a line.
    """
    here, above = F.filter(lines, lambda x: x["level"] == level), F.filter(lines, lambda x: x["level"] == level + 1)
    both = F.transform(F.filter(lines, lambda x: x["level"].between(level, level + 1)), lambda x: F.struct(x["level"] - level, x["said"]))
    passage = lambda kind, at, said: F.struct(F.lit(kind).alias("kind"), at.alias("level"), F.xxhash64(F.lit(kind), said).alias("passage"))
    whole = F.array(F.when((F.size(here) > 0) & (F.size(above) > 0), passage(0, F.lit(level), both)),
                    F.when(F.size(here) > 0, passage(1, F.lit(level), F.transform(here, lambda x: x["said"]))))
    single = F.filter(lines, lambda x: x["level"] >= level if level else x["level"] == 0)
    return F.array_distinct(F.concat(F.array_compact(whole), F.transform(single, lambda x: passage(2, x["level"], x["said"]))))


def _last_writers(passages: DataFrame) -> DataFrame:
    """Quoted passages with the last message that wrote them before, and how many did: (id, kind, level, writer, times).

    Passages are sorted in ranges, one to a task.  A passage in many messages fills several
    ranges; its last writer is carried from each to the next.
    """
    ranged = saved(passages.repartitionByRange("passage", "id").withColumn("range", F.spark_partition_id()), "passages")
    writer = F.when(~F.col("quoted"), F.col("id"))
    ends = ranged.groupBy("range").agg(F.min("passage").alias("first"), F.max("passage").alias("last"))
    before = Window.partitionBy("passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.join(F.broadcast(ends), "range").where("passage = first or passage = last").groupBy("range", "passage").agg(
        F.max(writer).alias("writer"), F.count(writer).alias("times")).select(
        "range", "passage", F.max("writer").over(before).alias("carried"), F.sum("times").over(before).alias("carried_times"))
    # A message does not answer itself: what it quotes comes before what it writes.
    so_far = Window.partitionBy("range", "passage").orderBy("id", F.col("quoted").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = ranged.withColumns({"own": F.max(writer).over(so_far), "own_times": F.count(writer).over(so_far)}).where("quoted")
    return own.join(F.broadcast(carried), ["range", "passage"], "left").select(
        "id", "kind", "level", F.coalesce("own", "carried").alias("writer"),
        (F.col("own_times") + F.coalesce("carried_times", F.lit(0))).alias("times")).where("writer is not null")


def reply_links(messages: DataFrame) -> DataFrame:
    """The message that each quoting message answers: (id, reply_to), for (id, text).

    A passage belongs to the last earlier message that wrote it.  A whole message quoted
    together with what it answers decides first, then a whole message, then single lines: those
    of the lowest level, then the line that the fewest messages wrote, then the latest message.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x: F.struct(_level(x).alias("level"), F.lower(F.trim(
        F.regexp_replace(F.regexp_replace(x, MARKS, ""), r"\s+", " "))).alias("said"))), lambda x: x["said"] != "")
    # The one-row generator keeps the lines from being taken apart again for every use.
    split = messages.select("id", F.explode(F.array(lines)).alias("lines"))
    said = lambda level: split.select("id", F.lit(level > 0).alias("quoted"), F.inline(_passages(F.col("lines"), level)))
    return _last_writers(said(0).union(said(1))).groupBy("id").agg(
        F.min(F.struct("kind", "level", "times", (-F.col("writer")).alias("later"))).alias("best")).select(
        "id", (-F.col("best.later")).alias("reply_to"))


def rebuild_conversations(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """Messages in their conversations, without quotes: (conversation, depth, message_id, reply_to, text).

    ``conversation`` is the message that began it and ``depth`` the number of replies from there,
    so sorting by both puts every reply behind what it answers.  Ids are whole
    numbers that rise with time; rows without one are conversations of their own, without an id.  A message that quotes nothing
    known, a null text included, begins a conversation.  Rows that repeat an id share its place.
    """
    chosen = messages.select(F.col(message_id).cast("long").alias("id"), F.col(text).alias("text"))
    known = chosen.where("id is not null")
    links = saved(reply_links(known), "replies")
    # Every round doubles the distance that "up" has gone towards the beginning.
    ways = saved(links.select("id", F.col("reply_to").alias("up"), F.lit(1).alias("depth")), "ways")
    while True:
        above = ways.select(F.col("id").alias("up"), F.col("up").alias("higher"), F.col("depth").alias("more"))
        if above.join(ways, "up", "left_semi").isEmpty():
            break
        ways = saved(ways.join(above, "up", "left").select(
            "id", F.coalesce("higher", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "ways")
    placed = known.join(links, "id", "left").join(ways, "id", "left").unionByName(chosen.where("id is null"), allowMissingColumns=True)
    return placed.select(F.coalesce("up", "id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"),
                         F.col("id").alias(message_id), "reply_to", _own_text(F.col("text")).alias(text))
