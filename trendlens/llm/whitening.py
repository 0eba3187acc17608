"""Whitened embeddings: principal components with unit variance and no correlation.

The covariance of all distinct vectors is summed on the executors.  Its components are
found by splitting: the polar decomposition of the covariance less a shift tells the directions with
more variance than the shift from those with less, and each part is split again.  The few
components asked for then go to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import job_dir

COMPONENTS = 4
STEPS = 256
_OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    n = len(a)
    x, low = a / np.linalg.norm(a), 1e-17
    for _ in range(30):
        if low >= 1:
            p, q, r = 3.0, 1.0, 3.0
        else:
            d = np.cbrt(4 * (1 - low**2) / low**4)
            p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
            q = (p - 1)**2 / 4
            r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, low = new, min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        if 1 - low < 1e-15 and moved < 1e-10:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal matrix whose first k columns span the directions of most variance; None if all are alike."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n))
    if spread <= 1e-15 * scale * n:
        return None
    mix = np.random.default_rng(n).standard_normal((n, n))
    best = None
    # A shift that meets an eigenvalue gives no clean split; another one does.
    for nudge in (0.0, 0.05, -0.05, 0.13, -0.13, 0.29, -0.29):
        above = (polar_factor(a - (mean + nudge * spread / np.sqrt(n)) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(above))
        if 0 < k < n:
            basis = np.linalg.qr(above @ mix)[0]
            # Once more, so that the complement is as exact as the range itself.
            basis = np.linalg.qr(np.hstack([above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:]]))[0]
            left = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
            if best is None or left < best[0]:
                best = left, basis, k
            if left <= 1e-14 * scale * n:
                break
    return best and best[1:]


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(covariance)
    values, vectors = [], []
    parts = [(covariance, np.eye(len(covariance)))] if len(covariance) else []
    while parts and len(values) < most:
        a, basis = parts.pop()
        found = _split(a, scale) if len(a) > 1 else None
        if found:
            turn, k = found
            low, high = turn[:, k:], turn[:, :k]
            for side in (low, high):  # the part with more variance comes off the stack first
                b = side.T @ a @ side
                parts.append(((b + b.T) / 2, basis @ side))
        else:
            for i in range(len(a)):
                v = basis[:, i] / np.linalg.norm(basis[:, i])
                values.append(v @ covariance @ v)
                vectors.append(v * np.sign(v[np.abs(v).argmax()]))
    order = np.argsort(-np.array(values), kind="stable")[:most]
    return np.array(values)[order], np.array(vectors).reshape(-1, len(covariance))[order].T


def fixed_point(embeddings: DataFrame, id_column: str, vector_column: str, steps: int = STEPS) -> DataFrame:
    """vec_id and x, the vector in whole steps of 1/``steps`` (rounded down); vectors with missing or infinite entries go."""
    entry = lambda c: c.cast("double")
    whole = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(entry(c)) < float("inf")))
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("v")).where(F.col("v").isNotNull() & whole)
    return rows.select("vec_id", F.transform("v", lambda c: F.floor(entry(c) * steps)).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers; a shorter list has zeros at its end."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def _totals(fit: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sums of their entries."""
    def add(batches):
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n += batch.num_rows
            total += _matrix(batch.column(0), width).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, width)), pa.array([n, *total.tolist()])], ["i", "total"])

    rows = dict(fit.select("x").mapInArrow(add, "i long, total long").groupBy("i").sum("total").collect())
    return rows.get(-1, 0), np.array([rows.get(i, 0) for i in range(width)], np.int64)


def _scatter(fit: DataFrame, centre: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all centred vectors, seen along ``directions``."""
    width, seen = directions.shape

    def multiply(batches):
        total = np.zeros((seen, seen))
        for batch in batches:
            x = (_matrix(batch.column(0), width) - centre) @ directions
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(seen)), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "row"])

    def add(batches):
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), _matrix(batch.column(1), seen)):
                rows[i] = rows.get(i, 0.0) + row
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array([r.tolist() for r in rows.values()], pa.list_(pa.float64()))], ["i", "row"])

    schema = "i long, row array<double>"
    rows = fit.select("x").mapInArrow(multiply, schema).repartition("i").mapInArrow(add, schema).collect()
    return np.array([r.row for r in sorted(rows)])


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """One row per vector and component (1: most variance) with its whitened coordinate.

    Vectors count in whole steps of 1/``steps``, which makes sums exact.  The covariance covers every
    distinct vector once; n is their number.  Also returned: explained (the component's share of all
    variance), deviation (n * n times the squared distance from the mean vector, exact; null where a long can't hold it)
    and identity_error (how far the covariance of the whitened vectors is from the identity).

    Vectors that are null or hold null or non-finite entries are left out; repeated rows are kept.  A shorter vector counts as
    having zeros at its end.  Components without variance are not returned, so a table of one distinct vector gives no rows.
    """
    spark = embeddings.sparkSession
    points = fixed_point(embeddings, id_column, vector_column, steps)
    stored = job_dir(spark, "whitening")
    points.select("x").distinct().write.parquet(stored)
    fit = spark.read.parquet(stored)
    width = fit.agg(F.max(F.size("x"))).first()[0] or 0
    n, total = _totals(fit, width)
    if not n or not width:
        return spark.createDataFrame([], _OUTPUT)
    centre = total / n
    covariance = _scatter(fit, centre, np.eye(width)) / n
    values, vectors = principal_components(covariance, min(components, width))
    real = values > 1e-12 * np.trace(covariance)
    values, vectors = values[real], vectors[:, real]
    if not len(values):
        return spark.createDataFrame([], _OUTPUT)
    directions = vectors / np.sqrt(values)
    error = float(np.abs(_scatter(fit, centre, directions) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)
    k = len(values)

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column(1), width)
            away = x * float(n) - total
            fits = (away**2).sum(1) < 9.2e18
            exact = np.where(fits, ((np.where(fits[:, None], x, 0) * n - np.where(fits[:, None], total, 0))**2).sum(1), 0)
            rows = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)), pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)), pa.array(((x - centre) @ directions).ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(project, _OUTPUT)
