"""Identify languages: multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three characters are hashed to a fixed number of features.
Document frequencies come from every labelled document.  The weights are trained on
a bounded sample, one document at a time, by follow-the-regularised-leader with L1 and
L2 penalties, so most stay exactly zero; a temperature fitted on documents that were
not trained on turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text's character n-grams, and how often each occurs."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    found, gram = [], np.zeros(len(chars), np.uint64)
    for order in ORDERS:
        gram = gram[:len(chars) - order + 1] * np.uint64(0x100000001B3) + chars[order - 1:] + np.uint64(order)
        found.append((gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64))
        if len(chars) <= order:
            break
    counts = np.bincount(np.concatenate(found), minlength=FEATURES)
    features = np.flatnonzero(counts)
    return features, counts[features]


def _weighed(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF values."""
    values = (1 + np.log(counts)) * rarity
    return values / max(np.sqrt((values**2).sum()), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        features, counts = count_grams(text)
        chance = _softmax(_weighed(counts, self.rarity[features]) @ self.weights[features] / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(samples: list[tuple[np.ndarray, np.ndarray, int]], languages: int, rate: float, l1: float, l2: float,
           passes: int) -> np.ndarray:
    """FTRL-proximal weights, with a learning rate for each."""
    z, squares = np.zeros((FEATURES, languages)), np.zeros((FEATURES, languages))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(samples)):
            at, values, label = samples[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None))


def fit(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        sample_per_language: int = 800, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, passes: int = 4) -> LanguageModel | None:
    """Learn from the documents that have a text and a language; None if there are none.

    About ``sample_per_language`` documents of each language are trained on, chosen by a
    hash of the id; frequencies of n-grams count all.
    """
    known = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and text != '' and lang is not null")
    # One row for each language.
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for value in batch.column("text"):
                docs[count_grams(value.as_py())[0]] += 1
        at = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(docs[at])], ["feature", "docs"])

    counted = known.select("text").mapInArrow(frequencies, "feature long, docs long").groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    docs = np.zeros(FEATURES)
    docs[counted["feature"]] = counted["docs"]
    rarity = np.log((1 + sum(sizes.values())) / (1 + docs)) + 1

    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, sample_per_language / sizes[name]))])
    place = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) / float(1 << 30)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 100):
                batch = whole.slice(low, 100)
                found = [[x.astype("<i4").tobytes() for x in count_grams(t.as_py())] for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang"), *(pa.array(x, pa.binary()) for x in zip(*found, strict=True))], ["lang", "features", "counts"])

    sample = known.where(place < F.element_at(share, F.col("lang"))).orderBy("id").select("text", "lang").mapInArrow(
        grams, "lang string, features binary, counts binary").toPandas()
    vectors = []
    for row in sample.itertuples():
        at = np.frombuffer(row.features, "<i4")
        vectors.append((at, _weighed(np.frombuffer(row.counts, "<i4"), rarity[at]), languages.index(row.lang)))
    held = vectors[::5] if len(vectors) >= 50 else vectors
    weights = _train([v for k, v in enumerate(vectors) if k % 5 or len(vectors) < 50], len(languages), rate, l1, l2, passes)
    scores, truth = np.array([v @ weights[at] for at, v, _ in held]).reshape(-1, len(languages)), [y for *_, y in held]
    # Each language keeps a small share of the truth, or a sample without errors would leave no doubt at all.
    aim = (np.eye(len(languages))[truth] * len(truth) + 1) / (len(truth) + len(languages))
    loss = lambda t: -(aim * np.log(_softmax(scores / t) + 1e-12)).sum(axis=1).mean()
    return LanguageModel(languages, rarity.astype(np.float32), weights.astype(np.float32), min(np.geomspace(0.05, 20, 120), key=loss))


def identify(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the probability of that language.

    Only the text counts.  Nulls, texts without a letter, and every text without a model
    are ``und`` with score 0.  Columns of these two names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(UNKNOWN, 0.0) if model is None or not t else model.predict(t) for t in texts], columns=["lang", "score"])

    readable = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    # So marked, a filter on the results stays behind them; moved before them, it would predict every text once more.
    return documents.withColumn("lang_pred", predict.asNondeterministic()(readable)).withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})
