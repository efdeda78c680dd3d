"""Every stage of the corpus pipeline on what the stage before left, and on an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import near_duplicates, repeated_passages
from tidewater.llm.scratch import saved

#: Names that operators use for their results; here the documents have such columns themselves.
TAKEN = ["score", "lang_pred", "n_words", "n_removed"]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    odd = spark.createDataFrame([(10**9, None, None, None, None), (10**9 + 1, " 123 ", "en", None, 5)], docs.schema)
    return docs.unionByName(odd).withColumns({name: F.concat(F.lit(name), "doc_id") for name in TAKEN})


def test_every_stage_works_on_all_that_the_one_before_kept(spark, documents):
    left = [documents]
    for name, stage in corpus_pipeline.STAGES:
        left.append(saved(stage(spark, left[-1], ""), "stage-test"))
    raw, known, single, clean, mixed, packed = left
    for docs in (known, single, clean, mixed):
        assert docs.columns == documents.columns
        assert docs.where(" or ".join(f"{name} <> concat('{name}', doc_id) or {name} is null" for name in TAKEN)).count() == 0
    ids = lambda docs: {r.doc_id for r in docs.select("doc_id").collect()}
    assert not {10**9, 10**9 + 1} & ids(known) and len(ids(known)) > 0.8 * len(ids(raw))
    assert known.where("lang is null").count() == 0
    assert ids(single) == ids(near_duplicates.group_near_duplicates(known).where("kept"))
    texts = {r.doc_id: r.text for r in repeated_passages.remove_repeats(single).where("n_removed < n_words or n_words = 0").collect()}
    assert {r.doc_id: r.text for r in clean.collect()} == texts
    assert ids(mixed) <= ids(clean) and ids(packed) == ids(mixed)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_a_stage_without_documents(spark, documents, name, stage):
    assert stage(spark, documents.limit(0), "").count() == 0


def test_the_language_of_a_text_is_predicted_once(spark, documents):
    """A filter on the prediction must not make a second one."""
    plan = corpus_pipeline.keep_known_languages(spark, documents, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
