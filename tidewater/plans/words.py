"""Word counts over lines of text.

Two tokenisations are used on purpose:

* *space words* (stream counts): split at every single U+0020 only, so
  tabs stay inside words and repeated, leading or trailing spaces give
  empty words, which count like any other;
* *words* (top words): maximal runs of characters that are not Unicode
  white space.

Words are compared exactly; case and Unicode form matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.relational import ranked_top
from tidewater.plans import read_table

# Characters with the Unicode White_Space property, as a regex class.
UNICODE_SPACE = r"[\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def space_words(lines: DataFrame, keep=()) -> DataFrame:
    """One row per space-separated word (``word``), beside the ``keep`` columns."""
    return lines.select(*keep, F.explode(F.split(F.col("value"), " ", -1)).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every space-separated word."""
    return space_words(lines).groupBy("word").count()


WORD_COUNT_STREAM_SQL = """
SELECT word, COUNT(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
"""


def word_counts_per_file(lines: DataFrame) -> DataFrame:
    """Counts that restart for every arrival batch: one row per (batch, word)."""
    return space_words(lines, keep=("arrival_file",)).groupBy("arrival_file", "word").count()


WORD_COUNT_PER_BATCH_SQL = """
SELECT arrival_file, word, COUNT(*) AS count
FROM (SELECT arrival_file, unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY arrival_file, word
"""


def unicode_words(lines: DataFrame) -> DataFrame:
    """One row per word: maximal runs of characters that are not Unicode white space."""
    return lines.select(F.explode(F.split(F.col("value"), UNICODE_SPACE, -1)).alias("word")).where(F.col("word") != "")


def top_words(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words (white-space separated), ranked; ties by word."""
    counts = unicode_words(lines).groupBy("word").count()
    ranked = ranked_top(counts, n, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM (
  SELECT word, COUNT(*) AS count
  FROM (SELECT unnest(regexp_split_to_array(value, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
        FROM text_lines)
  WHERE word <> '' GROUP BY word)
ORDER BY count DESC, word LIMIT 100
"""


def run_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(read_table(spark, folder, "text_lines"))


def run_word_count_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    return word_counts_per_file(read_table(spark, folder, "text_lines"))
