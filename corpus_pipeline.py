"""From raw documents to training sequences.

``STAGES`` names the steps in their order.  Each takes the session, the documents
that the step before left, and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, mixing, near_duplicates, packing, repeated_passages
from tidewater.llm.scratch import saved, use_text_batches

#: Documents whose language is less certain than this are left out.
LEAST_SCORE = 0.5


def _own_columns(docs: DataFrame, *taken: str) -> dict[str, str]:
    """Other names for columns of the documents that bear the name of an operator's result."""
    return {name: f"own_{name}" for name in taken if name in docs.columns}


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts without letters or a clear language; fill in languages that are missing.

    If no document has a language, none can be learned, and all are left out.
    """
    use_text_batches(spark)
    own = _own_columns(docs, "lang_pred", "score")
    judged = language.identify(docs.withColumnsRenamed(own), language.fit(docs))
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    use_text_batches(spark)
    copies = near_duplicates.group_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; leave out documents that lose all their words."""
    use_text_batches(spark)
    own = _own_columns(docs, "n_words", "n_removed")
    cleaned = repeated_passages.remove_repeats(docs.withColumnsRenamed(own))
    return cleaned.where("n_removed < n_words or n_words = 0").withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(
        *[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that sources have their target weights."""
    return mixing.mixed_documents(docs, n_chars="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces of sequences of 1024."""
    use_text_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
