"""Whitened embeddings against a dense eigenvalue solver."""

import numpy as np
import pytest

from trendlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("spectrum", [[5, 4, 3, 2, 1], [1e6, 1, 1e-3, 0, 0, 0], [3, 3, 3, 1, 1], [2] * 6, [0, 0, 0], [7], list(np.geomspace(1, 1e-9, 40))])
def test_components_equal_a_dense_solver(spectrum):
    n = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((n, n)))[0]
    a = turn @ np.diag(spectrum) @ turn.T
    a = (a + a.T) / 2
    values, vectors = whitening.principal_components(a, n)
    scale = max(spectrum) or 1
    assert np.abs(values - np.sort(spectrum)[::-1]).max() < 1e-13 * scale * n
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-13 * n
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13 * scale * n


def test_whitened_rows(spark):
    """Rows with odd vectors, copies and a clashing column."""
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32).tolist()
    bad = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    rows = [(i, v) for i, v in enumerate(data)] + [(5, data[5]), (None, data[6]), (700, data[7] + [0.0]), (701, data[8][:5])] + bad
    got = whitening.whiten(spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA).repartition(5)).toPandas()
    kept = [(i, v + [0.0] * (7 - len(v))) for i, v in rows if not any(i == b for b, _ in bad)]
    assert len(got) == 4 * len(kept)
    x = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in kept}
    fit = np.array([*{tuple(np.floor(256 * np.array(v, np.float64)).astype(int).tolist()) for _, v in rows[:304] if v and len(v) == 6}])
    fit = np.vstack([np.hstack([fit, np.zeros((len(fit), 1), int)]), x[700], x[701]])
    n, total = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for row in got.itertuples():
        if row.vec_id == row.vec_id:
            e, v = values[-row.component], vectors[:, -row.component]
            assert abs(abs((x[row.vec_id] - total / n) @ v / np.sqrt(e)) - abs(row.whitened)) < 1e-8
            assert row.deviation == ((n * x[row.vec_id] - total)**2).sum()
            assert abs(row.explained - e / values.sum()) < 1e-12


def test_tables_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, None, 0)], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [], 0)], SCHEMA)).count() == 0
