"""Whitening against numpy's own decomposition of the covariance; vectors are made up here."""

from __future__ import annotations

import numpy as np
import pytest

from geocorpus.llm.bidiagonal import right_singular_vectors
from geocorpus.llm.queries import whitened_components
from geocorpus.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten

RANDOM = np.random.default_rng(9)


@pytest.mark.parametrize("matrix", [
    RANDOM.normal(size=(40, 40)), np.eye(12), np.zeros((4, 4)), np.array([[3.0]]), np.diag(10.0 ** -np.arange(12)) @ RANDOM.normal(size=(12, 12)),
    RANDOM.normal(size=(20, 5)) @ RANDOM.normal(size=(5, 20)), np.diag(np.repeat([3.0, 2.0], 10) + 1e-9 * RANDOM.normal(size=20))])
def test_singular_vectors(matrix):
    squares, vectors = right_singular_vectors(matrix, len(matrix))
    wanted = np.linalg.svd(matrix, compute_uv=False)**2
    assert np.allclose(squares, wanted, rtol=0, atol=1e-13 * (wanted[0] + 1))
    assert vectors.shape[1] == np.linalg.matrix_rank(matrix) or wanted[-1] > 0
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-9)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * squares[:vectors.shape[1]], atol=1e-9 * (wanted[0] + 1))


def test_small_singular_values_are_relatively_exact():
    diagonal = 10.0 ** -np.arange(0, 12)
    squares, _ = right_singular_vectors(np.diag(diagonal), 12)
    assert np.allclose(squares, diagonal**2, rtol=1e-13)


def made_up_vectors(whole: bool) -> np.ndarray:
    rows = RANDOM.normal(size=(700, 12)) @ RANDOM.normal(size=(12, 12)) * 5 + 3
    return np.floor(rows).astype(int) + 1_000_000 if whole else rows


@pytest.mark.parametrize("whole", [True, False])
def test_components_match_the_covariance(spark, whole):
    rows = made_up_vectors(whole)
    kind = "bigint" if whole else "double"
    vectors = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(rows)], f"vec_id bigint, embedding array<{kind}>").selectExpr("*", "'x' Whitened", "1 factor")
    fitted = fit_whitening(vectors.repartition(40), components=5)
    found = whiten(vectors, fitted)
    centred = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    wanted = centred @ directions[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = np.array([r.whitened for r in found.orderBy("vec_id").collect()])
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-8)
    assert np.allclose(fitted.variances / fitted.total_variance, values[:-6:-1] / values.sum()) and identity_error(found) < 1e-10


def test_odd_vectors_are_left_out(spark):
    good = [(k, [k, k * k % 7, 5]) for k in range(20)] * 2
    odd = [(90, None), (91, []), (92, [1, None, 2]), (93, [1, 2]), (None, [1, 2, 5])]
    rows = whitened_components(spark.createDataFrame(good + odd, "vec_id bigint, embedding array<bigint>")).collect()
    assert len(rows) == 2 * 41 and {r.component for r in rows} == {1, 2} and {r.n for r in rows} == {41}  # the third entry never varies
    numbers = np.array([v for _, v in good] + [[1, 2, 5]])
    assert {r.deviation for r in rows} == set(((41 * numbers - numbers.sum(axis=0))**2).sum(axis=1).tolist())
    floats = spark.createDataFrame([(1, [1.0, float("nan")]), (2, [1.0, float("inf")]), (3, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert [r.vec_id for r in usable_vectors(floats).collect()] == [3]
    assert whitened_components(spark.createDataFrame([], "vec_id bigint, embedding array<bigint>")).count() == 0
    assert whitened_components(spark.createDataFrame([(1, [4, 4])] * 3, "vec_id bigint, embedding array<bigint>")).count() == 0
