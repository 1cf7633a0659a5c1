"""Whitening: equal to a plain eigendecomposition, for rows over several blocks."""

import numpy as np
import pytest

from bookflow.llm import whitening
from bookflow.llm.whitening import whiten


def test_equals_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 16)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 3)
    draw = np.random.default_rng(5)
    x = (draw.normal(size=(700, 20)) @ draw.normal(size=(20, 20)) * 50 + 1000).astype(int)
    rows = [(i % 650, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(901, None, "x"), (902, [1, None] + [0] * 18, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, at string").repartition(5)
    found, fit = whiten(vectors, 4)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == 700 and fit.sums == x.sum(0).tolist() and fit.identity_error < 1e-9
    assert np.allclose(fit.variances, variances[::-1][:4]) and np.isclose(fit.total, variances.sum())
    want = (x - x.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = sorted((r["vec_id"], r["vector"], r["whitened"]) for r in found.collect())
    want = sorted((i, v, w.tolist()) for (i, v, _), w in zip(rows, want))
    assert [r[:2] for r in found] == [r[:2] for r in want]
    a, b = (np.array([r[2] for r in side]) for side in (found, want))
    assert np.allclose(np.abs(a), np.abs(b)) and np.allclose(a * np.sign((a * b).sum(0)), b)


@pytest.mark.parametrize("rows,values", [([], None), ([(1, None)], None), ([(1, [2.0, 3.0])] * 3, None), ([(1, []), (2, [])], None),
                                         ([(1, [1.0]), (2, [1.0, 2.0])], 1), ([(1, [float("nan")]), (2, [1.0]), (3, [3.0])], 1)])
def test_few_directions(spark, rows, values):
    found, fit = whiten(spark.createDataFrame(rows, "vec_id long, vector array<double>"), 4)
    assert {len(r["whitened"]) for r in found.collect()} == ({values} if values else set())
    assert len(fit.variances) == (values or 0)
