"""Word counts over a stream of landed text-line files.

Lines land as JSON-lines files in folders named ``arrival_file=<n>``; the
folder number is read back as a column.  ``running_word_count`` keeps one
count per word for the life of the query (complete output).
``word_count_per_batch`` keeps no state: every micro-batch is counted on
its own inside ``foreachBatch``, per landed file, so counts never carry
over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.words import word_counts, word_counts_per_file
from tidewater.streaming.runner import (drain, per_batch_folders, read_batches, read_latest_batch, session_settings,
                                        state_settings, to_batch_folders)

LINE_SCHEMA = "value string, arrival_file int"


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None,
                file_format: str = "json") -> DataFrame:
    """Stream landed lines: JSON-lines files with a ``value`` member, or plain
    text files (``file_format="text"``, one line per row)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_format == "text":
        return reader.text(landing)
    return reader.json(landing)


def running_word_count(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       files_per_trigger: int | None = 10, file_format: str = "json") -> DataFrame:
    """Cumulative count per space-separated word; the table after the last batch."""
    counts = word_counts(line_stream(spark, landing, files_per_trigger, file_format))
    with session_settings(spark, state_settings(spark)):
        drain(to_batch_folders(counts, out, "complete"), checkpoint)
    return read_latest_batch(spark, out, counts.schema)


def word_count_per_batch(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         files_per_trigger: int | None = 10) -> DataFrame:
    """Counts per landed batch of lines; state never carries between batches.

    Each micro-batch is counted on its own, grouped by the landed file it
    came from, so the counts are per arrival batch however many files a
    trigger takes.
    """
    lines = line_stream(spark, landing, files_per_trigger)

    write = per_batch_folders(out)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        write(word_counts_per_file(batch), batch_id)

    drain(lines.writeStream.foreachBatch(count_batch), checkpoint)
    return read_batches(spark, out, word_counts_per_file(lines).schema).drop("batch_id")
