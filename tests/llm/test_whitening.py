"""Whitening against an eigendecomposition of the covariance, and its solver on awkward matrices."""

import numpy as np
import pytest

from riskframe.llm import whitening

RANDOM = np.random.default_rng(3)
SCHEMA = "vec_id long, vector array<double>, whitened string, sums string"


def test_equals_eigenvectors_of_the_covariance(spark):
    rows = RANDOM.normal(size=(3000, 6)) @ RANDOM.normal(size=(6, 6)) + 1e4
    rows[5:9] = rows[4]
    odd = [None, [], [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    table = [(at, vector, "x", "y") for at, vector in enumerate([*rows.tolist(), *odd])]
    vectors = spark.createDataFrame(table, SCHEMA).repartition(7)
    model = whitening.fit_whitening(vectors, components=4)
    found = {row.vec_id: row.whitened for row in whitening.whiten(vectors, model).collect()}
    assert sorted(found) == list(range(3000))

    centred = rows - rows.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 3000)
    wanted = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    got = np.array([found[at] for at in range(3000)])
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-8)
    assert np.allclose(model.variances, variances[::-1][:4]) and model.total == pytest.approx(variances.sum())
    assert model.n == 3000 and model.error < 1e-9


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, vector array<double>")
    model = whitening.fit_whitening(same)
    assert [row.whitened for row in whitening.whiten(same, model).collect()] == [[], []]
    assert whitening.fit_whitening(same.limit(0)) is None


HADAMARD = np.array([[1.0]])
for _ in range(4):
    HADAMARD = np.block([[HADAMARD, HADAMARD], [HADAMARD, -HADAMARD]])


@pytest.mark.parametrize(
    "matrix",
    [
        RANDOM.normal(size=(64, 64)),
        RANDOM.normal(size=(40, 40)) * np.logspace(0, -6, 40),
        RANDOM.normal(size=(30, 4)) @ RANDOM.normal(size=(4, 30)),
        np.repeat(RANDOM.normal(size=(20, 8)), 2, axis=1),
        HADAMARD @ np.linalg.qr(RANDOM.normal(size=(16, 16)))[0],
        RANDOM.normal(size=(3, 10)),
        np.zeros((3, 3)),
        np.ones((1, 1)),
    ],
)
def test_singular_values_and_directions(matrix):
    factor = np.linalg.qr(matrix, mode="r")
    squares, directions = whitening.principal_directions(factor)
    wanted = np.zeros(len(squares))
    singular = np.linalg.svd(factor, compute_uv=False)
    wanted[: len(singular)] = singular**2
    scale = max(wanted[0], 1e-300)
    assert np.allclose(squares, wanted, rtol=1e-9, atol=1e-13 * scale)
    kept = directions[:, squares > 1e-13 * scale]
    assert np.allclose(kept.T @ kept, np.eye(kept.shape[1]), atol=1e-9)
    assert np.allclose(kept.T @ factor.T @ factor @ kept, np.diag(squares[squares > 1e-13 * scale]), atol=1e-11 * scale)
