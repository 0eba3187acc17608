"""Quality of a text from its statistics, by gradient-boosted trees.

Features are counted over the whole text on the executors.  Trees are fitted on histograms
of a bounded labelled sample and flattened into arrays, so a batch of texts walks
each tree level with one numpy step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlens.llm.samples import bounded_sample, texts_of
from trendlens.llm.words import text_bytes, text_slices, words

SAMPLE_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 120, 4, 64, 0.1, 5.0
ACCEPT = 0.3

_KINDS = np.full(256, 9, np.uint8)
for _kind, _chars in enumerate([bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t", b"\n\r", b".,;:'\"-?",
                                b"!", b"|<>{}[]()/\\=_", b"#$%&*@+~^`"]):
    _KINDS[list(_chars)] = _kind
_KINDS[128:] = 10
N_KINDS = 11


@dataclass
class QualityModel:
    """``TREES`` complete trees: split feature and threshold by node, value by leaf."""
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def statistics(texts: pa.Array) -> np.ndarray:
    """Length, shares of character kinds, and word length and repetition of each text."""
    data, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    row = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(row * N_KINDS + _KINDS[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    found = words(texts)
    counts = np.diff(found.first)
    of = np.repeat(np.arange(n), counts)
    length = (found.end - found.start).astype(np.float64)
    some = np.maximum(counts, 1)
    mean = np.bincount(of, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(of, length**2, n) / some - mean**2, 0))
    order = np.lexsort((found.hash, of))
    new = np.ones(len(order), bool)
    new[1:] = (found.hash[order][1:] != found.hash[order][:-1]) | (of[order][1:] != of[order][:-1])
    distinct = np.bincount(of[order][new], minlength=n)
    runs = np.diff(np.append(np.flatnonzero(new), len(order)))
    commonest = np.zeros(n)
    np.maximum.at(commonest, of[order][new], runs)
    same = np.zeros(len(data), bool)
    same[1:] = (data[1:] == data[:-1]) & (row[1:] == row[:-1])
    doubled = np.bincount(row[same], minlength=n)
    # Short texts hold few repeats by chance; the square root evens lengths out.
    return np.column_stack([np.log1p(sizes), np.log1p(counts), mean, spread, distinct / some, distinct / np.sqrt(some),
                            commonest / some, doubled / np.maximum(sizes, 1), kinds / np.maximum(sizes, 1)[:, None],
                            counts / np.maximum(kinds[:, 4] + 1, 1)])


def fit_trees(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Logistic gradient boosting: each level picks its nodes' best splits from gradient histograms."""
    rows, features = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(features)]
    binned = np.column_stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    all_features, all_thresholds, leaves = [], [], []
    total = np.full(rows, base)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(rows, np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            cut = np.full(width, -1)
            for f in range(features):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + SMOOTHING) + (g_all - g)**2 / (h_all - h + SMOOTHING) - g_all**2 / (h_all + SMOOTHING)
                gain = gain[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best + 1e-9
                best[better], cut[better] = gain[np.arange(width), at][better], at[better]
                feature[first:first + width][better] = f
                threshold[first:first + width][better] = edges[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(rows), feature[node]] > threshold[node])
        leaf_of = node - inner
        leaf = RATE * np.bincount(leaf_of, gradient, inner + 1) / (np.bincount(leaf_of, weight, inner + 1) + SMOOTHING)
        total += leaf[leaf_of]
        all_features.append(feature)
        all_thresholds.append(threshold)
        leaves.append(leaf)
    return QualityModel(base, np.array(all_features), np.array(all_thresholds), np.array(leaves))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``sample_rows`` rows of ``labels`` (doc_id, quality 0 or 1) and their texts.

    Only statistics of the sample reach the driver.  Without a labelled text,
    every text scores one half.
    """
    usable = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg({"quality": "max"})
    sample = bounded_sample(usable.toDF("doc_id", "quality"), "doc_id", sample_rows)

    def measure(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(at, len(texts)).cast(pa.float64()),
                                                  pa.array(statistics(texts).tolist(), pa.list_(pa.float64()))], ["y", "x"])

    rows = texts_of(docs, sample).select("text", "quality").mapInArrow(measure, "y double, x array<double>").toPandas()
    if rows.empty:
        none = np.zeros((0, 0))
        return QualityModel(0.0, none, none, none)
    x = np.column_stack([rows["y"].to_numpy(), np.stack(rows["x"])])
    x = x[np.lexsort(x.T)]
    return fit_trees(x[:, 1:], x[:, 0])


def score_quality(docs: DataFrame, model: QualityModel, accept: float = ACCEPT) -> DataFrame:
    """Every row of ``docs`` with score (0 to 1) and predicted (1 from ``accept`` on) of its whole text.

    A null text scores as an empty one.  All other columns are kept, except
    earlier ones named ``score`` or ``predicted``.
    """
    kept = docs.drop("score", "predicted")

    def score(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                scores = model.score(statistics(texts))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(texts)).columns, pa.array(scores), pa.array((scores >= accept).astype(np.int32))],
                    [*batch.schema.names, "score", "predicted"])

    schema = type(kept.schema)(list(kept.schema.fields)).add("score", "double").add("predicted", "integer")
    return kept.mapInArrow(score, schema)


def drop_poor(docs: DataFrame, model: QualityModel, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` that score ``accept`` or more, with all their columns as they were."""
    aside = {c: f"_own_{c}" for c in ("score", "predicted") if c in docs.columns}
    kept = score_quality(docs.withColumnsRenamed(aside), model, accept).where("predicted = 1").drop("score", "predicted")
    return kept.withColumnsRenamed({v: k for k, v in aside.items()})
