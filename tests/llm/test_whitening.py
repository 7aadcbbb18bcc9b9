"""Whitening against one local computation over all vectors."""

import math

import numpy as np
import pytest

from strata.llm import whitening


def test_whitening_equals_local_computation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 3)
    r = np.random.default_rng(5)
    base = (r.normal(size=(150, 6)) * [3, 2, 1, 0.5, 0.1, 0.1] + 7).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(base)] + [(1000 + k, base[3].tolist(), 1) for k in range(90)]
    # Made-up odd rows: nothing, holes, no numbers, a short vector, a repeated row and a null id.
    odd = [(2000, None, 0), (2001, [1.0, None], 0), (2002, [math.nan] * 6, 0), (2003, [math.inf] * 6, 0)]
    short = [(3000, [7.0], 0), (3000, [7.0], 0), (None, [1.0] * 6, 0)]
    table = spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<float>, row int")
    got = whitening.whiten(table).collect()

    filled = [[*v, *[0.0] * (6 - len(v))] for _, v, _ in rows + short]
    x = np.floor(np.array(filled, dtype=np.float32).astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variance, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    variance, vectors = variance[::-1], vectors[:, ::-1]
    want = (x - total / n) @ vectors / np.sqrt(variance)
    assert len(got) == 4 * len(x)
    by = {}
    for row in got:
        by.setdefault((row["vec_id"], row["component"]), []).append(row)
    for c in range(4):
        pairs = [(by[vec_id, c + 1][0], k) for k, (vec_id, _, _) in enumerate(rows + short)]
        whitened = np.array([row["whitened"] for row, _ in pairs])
        sign = np.sign(whitened @ want[:, c])
        assert np.allclose(whitened, sign * want[:, c], atol=1e-9)
        for row, k in pairs:
            assert (row["n"], row["deviation"]) == (n, int(((n * x[k] - total) ** 2).sum()))
            assert row["explained"] == pytest.approx(variance[c] / variance.sum(), rel=1e-9)
            assert row["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in whitening.whiten(same).collect()} == {
        (vec_id, component, 1, 0, None, 0.0, 0.0) for vec_id in (1, 2) for component in (1, 2)}


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whiten(none).collect() == []
