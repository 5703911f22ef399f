"""Whitening against NumPy's own eigenvalues and exact sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flowvigil.llm import whitening


def _symmetric(values, seed=0):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [[5, 3, 1, 0.5, 0.1], [-2, -1, 0.5, 1, 1, 7], [0.0, 0.0, 3.0], [1e-9, 1.0, 1e6, 4.0]])
def test_counts_of_eigenvalues(values):
    matrix = _symmetric(values)
    for shift in (-1.5, 0.3, 0.9, 2.0, 6.0, 1e7):
        assert whitening.eigenvalues_above(matrix, shift) == sum(v > shift for v in values)
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 40, 40),
        [9, 9, 9, 2, 1],  # ties
        [4, 4 - 1e-9, 1, 1e-18],  # nearly ties
        [1e-8, 3e-8, 2e-8],
        [7, 0, 0, 0],
        np.exp(-np.arange(60.0)),
    ],
)
def test_leading_components(values):
    matrix = _symmetric(values, 3)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    want = want[want > 1e-12 * want[0]][:4]
    found = whitening.leading_components(matrix, 4)
    assert np.allclose(found.values, want, rtol=1e-9, atol=1e-14 * want[0])
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(len(want)), atol=1e-10)
    assert np.allclose(matrix @ found.vectors, found.vectors * found.values, atol=1e-12 * want[0])


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((600, 12)) * np.arange(1, 13)).astype(np.float32)
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), 0.5) for i in range(300)]
    bad = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows += [(5000 + i, v, None) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n double").repartition(5)
    got = whitening.whiten(table).toPandas()

    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, columns = np.linalg.eigh(np.cov(distinct.T, bias=True))
    order = np.argsort(-values)[:4]
    assert len(got) == 4 * 900 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for k, part in got.groupby("component"):
        part = part.set_index("vec_id").sort_index()
        want = (x - sums / n) @ columns[:, order[k - 1]] / math.sqrt(values[order[k - 1]])
        have = part.whitened.loc[: len(x) - 1].to_numpy()
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-9
        assert part.explained.iloc[0] == pytest.approx(values[order[k - 1]] / values.sum())
        assert [int(d) for d in part.deviation.loc[: len(x) - 1]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
        assert (part.whitened.loc[1000:] == part.whitened.loc[0]).all()


def test_large_entries_are_exact_and_few_vectors_work(spark):
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 3.0]), (3, [0.0, 0.5])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    x = [[int(c * 256) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x, strict=True)]
    want = [sum((3 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    assert [int(d) for d in got.sort_values("vec_id")[got.component == 1].deviation] == want
    frame = lambda r: spark.createDataFrame(r, "vec_id long, embedding array<double>")
    assert whitening.whiten(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whiten(frame([])).count() == 0
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whiten(frame([(1, [1.0, 2.0]), (2, [1.0])]))
