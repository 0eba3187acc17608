"""Language of a text from the short character sequences it holds.

Two texts are alike by the number of distinct byte sequences of one to three
bytes they share (a blended-spectrum presence kernel, scaled by the sizes of
both sets).  Kernel ridge regression, one language against the rest, is fitted on a Nyström
basis of landmark texts.  Since that kernel is a product of presence vectors,
the landmarks fold into one weight matrix and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.samples import bounded_sample, texts_of
from trendlens.llm.words import _LOWER, text_bytes, text_slices

FEATURES = 1 << 14
LONGEST = 3
SAMPLE_ROWS = 4000
LANDMARKS = 400
RIDGE = 1e-2
UNKNOWN = "und"
_ROWS = 256


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray


def presence(texts: pa.Array) -> np.ndarray:
    """Which of ``FEATURES`` hashed byte sequences each text holds anywhere (rows x features)."""
    data, offsets = text_bytes(texts)
    out = np.zeros(len(texts) * FEATURES, bool)
    data = _LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    code = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        usable = len(data) - n + 1
        if usable <= 0:
            break
        code = code[:usable] * np.uint32(256) + data[n - 1:]
        place = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(18)
        inside = row[:usable] == row[n - 1:]
        out[(row[:usable] * FEATURES + place)[inside]] = True
    return out.reshape(len(texts), FEATURES)


def _scaled(present: np.ndarray) -> np.ndarray:
    return present.astype(np.float32) / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1)).astype(np.float32)


def fit_language(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, landmarks: int = LANDMARKS,
                 ridge: float = RIDGE) -> LanguageModel:
    """Learn from at most ``sample_rows`` rows of ``docs`` that have a language and a text.

    Executors turn texts into presence bits; only those (2 KB a row) reach the driver.
    Without a labelled row, the model knows no language.
    """
    usable = docs.where("doc_id is not null and lang is not null and text is not null")
    sample = bounded_sample(usable.select("doc_id", "lang"), "doc_id", sample_rows)

    def bits(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                packed = np.packbits(presence(texts), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(at, len(texts)), pa.array([r.tobytes() for r in packed], pa.binary())],
                    ["lang", "bits"])

    rows = texts_of(docs, sample).select("text", "lang").mapInArrow(bits, "lang string, bits binary").toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    rows = rows.sort_values(["bits", "lang"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    packed = np.frombuffer(b"".join(map(bytes, rows["bits"])), np.uint8).reshape(len(rows), -1)
    x = _scaled(np.unpackbits(packed, axis=1))
    y = (rows["lang"].to_numpy()[:, None] == np.array(languages)[None, :]).astype(np.float64)
    chosen = np.random.default_rng(0).permutation(len(x))[:landmarks]
    basis = x[chosen]
    across = (x @ basis.T).astype(np.float64)
    within = across[chosen]
    normal = across.T @ across + ridge * len(x) * (within + 1e-6 * np.eye(len(chosen))) / len(chosen)
    return LanguageModel(languages, (basis.T @ np.linalg.lstsq(normal, across.T @ y, rcond=None)[0]).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    ``und`` with score 0 where the text is null or has no letter, or the
    model knows no language.  Equal scores go to the language first in order.
    """
    languages, weights = model.languages, model.weights

    def predict(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                names, scores = [], []
                for i in range(0, len(texts), _ROWS):
                    score = _scaled(presence(texts.slice(i, _ROWS))) @ weights
                    names.append(score.argmax(1))
                    scores.append(np.clip(score.max(1), 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), batch.column("lettered").slice(at, len(texts)),
                     pa.array(np.array(languages, object)[np.concatenate(names)], pa.string()),
                     pa.array(np.concatenate(scores).astype(np.float64))], ["doc_id", "lettered", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       lettered.alias("lettered"))
    if not languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(predict, "doc_id long, lettered boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
