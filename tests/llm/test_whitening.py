"""Whitened vectors against a dense solution."""

import numpy as np
import pytest

from salesmart.llm.eigen import count_above, largest_eigenvectors
from salesmart.llm.whitening import whiten


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_eigenvectors(size):
    random = np.random.default_rng(size)
    x = random.standard_normal((3 * size, size)) * random.uniform(0.1, 3, size)
    v = x.T @ x
    expected = np.linalg.eigvalsh(v)[::-1]
    for shift in random.uniform(0, expected[0], 9):
        assert count_above(v, shift) == (expected > shift).sum()
    values, vectors = largest_eigenvectors(v, 4)
    assert np.allclose(values, expected[:4], rtol=1e-13)
    assert np.allclose(v @ vectors, vectors * values, atol=1e-12 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_equal_and_missing_eigenvalues():
    assert largest_eigenvectors(np.eye(6), 4)[0] == pytest.approx([1] * 4)
    assert largest_eigenvectors(np.diag([3.0, 3, 2, 0, 0]), 4)[0] == pytest.approx([3, 3, 2])
    assert len(largest_eigenvectors(np.zeros((3, 3)), 4)[0]) == 0
    assert count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 1]).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = list(enumerate(vectors + vectors[:40] * 3 + odd)) + [(None, vectors[0])]
    df = spark.createDataFrame([(k, v, 0, "x") for k, v in rows], "vec_id long, embedding array<float>, n int, x string").repartition(5)
    result = whiten(df).collect()

    x = np.floor(np.array(vectors) * 256).astype(int)
    total, n = x.sum(axis=0), len(x)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(result) == 4 * (300 + 120 + 1)
    signs = {}
    for row in result:
        k = row["component"] - 1
        own = x[(row["vec_id"] or 0) % 300 if (row["vec_id"] or 0) < 300 else (row["vec_id"] - 300) % 40]
        expected = (own - total / n) @ directions[:, k] / np.sqrt(values[k])
        assert row["n"] == n and row["deviation"] == ((n * own - total) ** 2).sum()
        assert abs(row["whitened"]) == pytest.approx(abs(expected), abs=1e-9)
        if abs(expected) > 1e-6:
            assert signs.setdefault(k, np.sign(expected * row["whitened"])) == np.sign(expected * row["whitened"])
        assert row["explained"] == pytest.approx(values[k] / values.sum())
        assert row["identity_error"] < 1e-10


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
