"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns one row for each fact about the operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (divergence, language, mixing, near_duplicates, neighbours, packing, ranked_search, repeated_passages,
                           simhash, sketches, url_rules, warc)
from tidewater.llm.words import WORD
from tidewater.session import fresh_path

URL_RULES = (
    url_rules.Rule("org", "/", allow=True),
    url_rules.Rule("example.org", "/es/", allow=False),
    url_rules.Rule("example.org", "/en/1", allow=False),
    url_rules.Rule("com", "/fr/", allow=True),
    url_rules.Rule("com", "/de/", allow=False),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's URL best, and whether the page may stay."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weights 5, 2 and 1 takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def run_packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and state what the archive gives back."""
    path = fresh_path(spark, "web-archive")
    warc.write_archive(_table(spark, folder, "pages"), path, captured="1970-01-01T00:00:00Z")
    return warc.record_summaries(spark, path)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def run_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents have already, and a digest of the rest."""
    cleaned = repeated_passages.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.array_join(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)), " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from two thirds of the documents."""
    documents = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = language.fit(documents.where("not held_out"))
    return language.identify(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text, and how near they are to an edited version and to the next text."""
    return sketches.compare_with_edits(_table(spark, folder, "documents"))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart."""
    return divergence.audit_sources(_table(spark, folder, "documents"))


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to find where it has leaked into the corpus."""
    index = ranked_search.build_index(_table(spark, folder, "documents"))
    return ranked_search.search(index, _table(spark, folder, "benchmark"))


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    return simhash.group_by_simhash(_table(spark, folder, "documents"))
