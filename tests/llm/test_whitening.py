"""Whitening and its exact eigenvalues against plain numpy."""

import math

import numpy as np
import pytest

from wirestats.llm import queries, spectrum, whitening


def scatter(x):
    n, sums = len(x), x.sum(axis=0)
    return [[int(value) for value in row] for row in n * (x.T @ x) - np.outer(sums, sums)]


@pytest.mark.parametrize("rows,size,seed", [(500, 12, 1), (40, 5, 2), (3, 6, 3), (9, 1, 4)])
def test_spectrum_matches_numpy(rows, size, seed):
    x = np.random.default_rng(seed).integers(-300, 300, (rows, size)) * np.arange(1, size + 1)
    matrix = scatter(x)
    polynomial = spectrum.combine({prime: spectrum.polynomial_modulo(matrix, prime).tolist() for prime in spectrum.primes_for(matrix)})
    assert polynomial[-1] == 1 and polynomial[-2] == -sum(matrix[k][k] for k in range(size))
    values, vectors = np.linalg.eigh(np.array(matrix, float))
    roots = spectrum.largest_roots(polynomial, 4)
    assert len(roots) == min(4, size, rows - 1)
    assert np.allclose([float(root) for root in roots], values[::-1][:len(roots)], rtol=1e-12)
    found = spectrum.eigenvectors(matrix, roots)
    assert np.allclose(np.abs((found * vectors[:, ::-1][:, :len(roots)]).sum(axis=0)), 1)


def test_repeated_and_zero_eigenvalues():
    # Three dimensions with the same variance and one without any.
    matrix = [[8, 0, 0, 0], [0, 8, 0, 0], [0, 0, 8, 0], [0, 0, 0, 0]]
    polynomial = spectrum.combine({prime: spectrum.polynomial_modulo(matrix, prime).tolist() for prime in spectrum.primes_for(matrix)})
    assert polynomial == [0, -512, 192, -24, 1]
    roots = spectrum.largest_roots(polynomial, 4)
    assert [round(float(root), 12) for root in roots] == [8, 8, 8]
    found = spectrum.eigenvectors(matrix, roots)
    assert np.allclose(found.T @ found, np.eye(3)) and np.allclose(found[3], 0)


def table(spark, vectors, tmp_path):
    spark.createDataFrame([(k, vector, "extra", 7) for k, vector in enumerate(vectors)],
                          "vec_id long, embedding array<float>, x string, n int").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return queries.whitened_vectors(spark, str(tmp_path))


def test_whitened_vectors_match_numpy(spark, tmp_path):
    random = np.random.default_rng(5)
    vectors = [[float(value) for value in row] for row in random.normal(size=(300, 6)) * [3, 1, 2, .5, 1, .1]]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    vectors += vectors[:20] + odd + [[-0.0] * 6, [0.0] * 6]  # repeated rows, and zero with either sign
    kept = [k for k, vector in enumerate(vectors) if vector and len(vector) == 6 and all(c is not None and math.isfinite(c) for c in vector)]
    x = np.floor(256 * np.array([vectors[k] for k in kept], np.float32).astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = table(spark, vectors, tmp_path).collect()
    assert sorted((row.vec_id, row.component) for row in rows) == [(k, c) for k in kept for c in (1, 2, 3, 4)]
    place = {k: p for p, k in enumerate(kept)}
    found = np.zeros_like(want)
    for row in rows:
        found[place[row.vec_id], row.component - 1] = row.whitened
        assert row.n == n and row.deviation == sum((n * x[place[row.vec_id]] - sums) ** 2) and row.identity_error < 1e-9
        assert math.isclose(row.explained, values[-row.component] / values.sum(), rel_tol=1e-9)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_vectors_without_variance_have_no_components(spark, tmp_path, vectors):
    assert table(spark, vectors, tmp_path).count() == 0


def test_sums_beyond_64_bits(spark, tmp_path):
    rows = table(spark, [[1e15, 0.0], [-1e15, 1.0], [0.0, 2.0]], tmp_path).collect()
    assert len(rows) == 6 and all(row.deviation is None or row.deviation >= 0 for row in rows)
    assert rows[0].identity_error < 1e-4
