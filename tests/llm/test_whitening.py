"""Whitened embeddings against numpy's eigenvectors, and the exact steps against plain ones."""

import math
from fractions import Fraction

import numpy as np
import pytest

from ratinglens.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def plain(rows, count=16):
    """Grid vectors by id, and mean, variances and components of the distinct ones."""
    kept = {i: np.floor(np.array(v, float) * 64) + 1_000_000 for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.unique(np.stack(list(kept.values())), axis=0)
    variances, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    return kept, fit, variances[::-1][:count], vectors[:, ::-1][:, :count]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_embeddings_of_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    kept, fit, variances, vectors = plain(table)
    found = queries.whitened_embeddings(spark, data_dir).collect()
    assert len(found) == 16 * len(kept)
    sums, spread = fit.sum(axis=0).astype(int), np.trace(np.cov(fit.T, bias=True))
    sign = {}
    for row in found:
        k, x = row.component - 1, kept[row.vec_id]
        want = (x - fit.mean(axis=0)) @ vectors[:, k] / math.sqrt(variances[k])
        if abs(want) > 0.01:
            assert sign.setdefault(k, np.sign(want * row.whitened)) == np.sign(want * row.whitened)
        assert abs(row.whitened) == pytest.approx(abs(want), abs=1e-7)
        assert (row.n, row.deviation) == (len(fit), ((len(fit) * x.astype(int) - sums) ** 2).sum())
        assert row.explained == pytest.approx(variances[k] / spread, rel=1e-9)
        assert row.identity_error < 1e-9


def test_odd_rows(spark):
    """Nulls, values out of range, another length, copies, an equal entry in all, and columns named like results."""
    nan, inf = float("nan"), float("inf")
    good = [(1, [0.1, 0.5, 2.0]), (2, [0.3, -0.5, 2.0]), (3, [0.9, 0.25, 2.0]), (4, [0.1, 0.5, 2.0]), (None, [0.4, 0.1, 2.0])]
    bad = [(5, None), (6, [0.1, None, 2.0]), (7, [nan, 1.0, 2.0]), (8, [1.0, -inf, 2.0]), (9, []), (10, [1.0]), (11, [1e30, 0.0, 2.0])]
    rows = whitening.whiten(spark.createDataFrame([(i, v, "x") for i, v in good + bad], SCHEMA)).collect()
    assert sorted((row.vec_id or 0, row.component) for row in rows) == [(i, k) for i in range(5) for k in (1, 2)]
    assert {row.n for row in rows} == {4} and rows[0].identity_error < 1e-12
    same = {row.vec_id: [] for row in rows}
    for row in rows:
        same[row.vec_id].append((row.component, row.whitened))
    assert sorted(same[1]) == sorted(same[4])


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]])
def test_nothing_to_whiten(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 0 and found.columns[:2] == ["vec_id", "component"]


def test_equal_variances_have_orthogonal_components(spark):
    corners = [[float(i == j) for j in range(5)] for i in range(5)] + [[-float(i == j) for j in range(5)] for i in range(5)]
    rows = whitening.whiten(spark.createDataFrame([(i, v, "x") for i, v in enumerate(corners)], SCHEMA)).collect()
    assert len(rows) == 50 and rows[0].identity_error < 1e-12


def test_characteristic_polynomial_is_exact(spark):
    random = np.random.default_rng(3)
    part = random.integers(-(10**6), 10**6, (4, 6)).astype(object)
    for matrix in (part.T @ part, np.zeros((3, 3), object), np.diag([5, 5, 7]).astype(object), np.array([[0, 0, 0], [0, 2, 1], [0, 1, 2]], object)):
        power, want = np.eye(len(matrix), dtype=object).astype(object), [1]
        for k in range(1, len(matrix) + 1):  # Faddeev and Leverrier's recurrence
            power = matrix @ power
            want.append(int(Fraction(-np.trace(power), k)))
            power = power + want[-1] * np.eye(len(matrix), dtype=int).astype(object)
        assert whitening.characteristic_polynomial(spark, matrix) == want[::-1]


def test_roots_with_repeats_and_neighbours():
    polynomial = np.array([1], object)
    for root in (0, 3, 3, 10**12, 10**12 + 1, 10**12 + 1):
        polynomial = np.convolve(polynomial, np.array([-root, 1], object))
    scale, *found = whitening.largest_roots(polynomial.tolist(), 10)
    assert [-(-root >> scale) for root in found] == [10**12 + 1, 10**12 + 1, 10**12, 3, 3]
