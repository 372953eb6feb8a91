"""Whitened embeddings against numpy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.llm import whitening


@pytest.mark.parametrize("width", [1, 2, 3, 30, 90])
def test_leading_eigenvalues_of_any_rank(width):
    random = np.random.default_rng(width)
    for rank in {1, width // 2 or 1, width}:
        half = random.normal(size=(width, rank)) * random.uniform(0.1, 5, rank)
        matrix = half @ half.T
        values, vectors = whitening.leading(matrix, 4)
        expected = np.linalg.eigvalsh(matrix)[::-1][:4]
        assert values == pytest.approx(np.maximum(expected, 0), abs=1e-12 * expected[0])
        assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * expected[0]
        assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 1e-12
        for shift in (expected[0] * 1.01, expected[0] * 0.99, expected[0] / 7):
            assert whitening.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_equal_eigenvalues_have_orthogonal_vectors():
    values, vectors = whitening.leading(np.diag([2.0, 5, 5, 1, 5]), 4)
    assert values == pytest.approx([5, 5, 5, 2]) and np.abs(vectors @ vectors.T - np.eye(4)).max() < 1e-12
    assert whitening.leading(np.zeros((2, 2)), 4)[0].tolist() == [0, 0]


def test_whiten_matches_numpy(spark):
    random = np.random.default_rng(8)
    # Made up for the test: many copies of one vector, and rows that cannot be used.
    good = [(i, [float(v) for v in random.normal(size=6) * [5, 4, 3, 2, 1, 1]], "x") for i in range(200)]
    copies = [(1000 + i, good[7][1], "x") for i in range(300)]
    bad = [(-1, None, "x"), (-2, [1.0] * 5 + [None], "x"), (-3, [float("nan")] * 6, "x"), (-4, [float("inf")] * 6, "x"), (-5, [], "x"), (-6, [1.0], "x")]
    rows = spark.createDataFrame(good + copies + bad + [(None, good[0][1], None)], "vec_id long, embedding array<double>, x string")
    found = whitening.whiten(rows).collect()
    x = np.floor(256 * np.array([r[1] for r in good])).astype(np.int64)
    sums, covariance = x.sum(0), np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    by_id = {r.id: r for r in found}
    assert len(found) == 501 and set(by_id) == {r[0] for r in good + copies} | {None}
    got = np.array([by_id[i].whitened for i in range(200)])
    expected = (x - sums / 200) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert got == pytest.approx(expected * np.sign((got * expected).sum(0)), abs=1e-9)
    assert [by_id[i].deviation for i in range(200)] == ((200 * x - sums) ** 2).sum(1).tolist()
    assert found[0].n == 200 and found[0].identity_error < 1e-12 and found[0].explained == pytest.approx(values[::-1][:4] / values.sum())
    assert by_id[1005].whitened == by_id[7].whitened


def test_vectors_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.id, r.n, r.deviation, r.whitened) for r in whitening.whiten(one).orderBy("id").collect()] == [(1, 1, 0, []), (2, 1, 0, [])]
    assert whitening.whiten(one.where(F.lit(False))).collect() == []
