"""Whitened vectors against a dense eigendecomposition, and the eigenvector search on its own."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitflow.llm import whitening


@pytest.mark.parametrize(("dimensions", "wanted", "rank"), [(5, 9, 5), (40, 12, 40), (200, 6, 200), (120, 30, 20)])
def test_eigenpairs_equal_a_dense_decomposition(dimensions, wanted, rank):
    rng = np.random.default_rng(dimensions)
    rows = rng.standard_normal((300, rank)) @ rng.standard_normal((rank, dimensions))
    matrix = rows.T @ rows / len(rows)
    products = []

    def product(columns):
        products.append(columns.shape[1])
        return matrix @ columns

    values, vectors = whitening.leading_eigenpairs(product, dimensions, wanted)
    expected = np.linalg.eigvalsh(matrix)[::-1][: min(wanted, rank)]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert max(products) <= wanted


def test_repeated_eigenvalues():
    values, vectors = whitening.leading_eigenpairs(lambda x: x * 3.0, 50, 4)
    assert np.allclose(values, 3) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_rows_equal_a_dense_whitening(spark):
    rng = np.random.default_rng(3)
    # Far from the origin, so that products of uncentred values would lose the spread.
    values = np.floor(rng.standard_normal((400, 12)) * np.arange(1, 13) * 9) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 11 + [None], "x"), (903, [float("nan")] * 12, "x"), (904, [float("inf")] * 12, "x"), (905, [1.0, 2.0], "x")]
    repeated = [rows[7], rows[7]]
    vectors = spark.createDataFrame(rows + odd + repeated, "vec_id bigint, vector array<double>, n string").repartition(5)
    found = whitening.whiten(whitening.squared_deviations(whitening.usable_vectors(vectors)), components=5).toPandas()
    assert len(found) == 402 * 5 and set(found.n) == {402} and found.identity_error.max() < 1e-10

    fitted = np.vstack([values, values[7], values[7]])
    exact = [[402 * int(x) - int(s) for x, s in zip(row, fitted.sum(axis=0), strict=True)] for row in fitted]
    centred = np.array(exact) / 402
    eigenvalues, directions = np.linalg.eigh(centred.T @ centred / 402)
    for component, some in found.groupby("component"):
        some = some.sort_values("vec_id", kind="stable").drop_duplicates("vec_id")
        expected = centred[:400] @ directions[:, -component] / np.sqrt(eigenvalues[-component])
        sign = np.sign(expected[0] * some.whitened.iloc[0])
        assert np.allclose(some.whitened * sign, expected, atol=1e-9)
        assert np.allclose(some.explained, eigenvalues[-component] / eigenvalues.sum(), rtol=1e-10)
        assert some.deviation.tolist() == [sum(x * x for x in row) for row in exact[:400]]


def test_nothing_to_whiten(spark):
    empty = spark.createDataFrame([], "vec_id bigint, vector array<double>")
    equal = spark.range(3).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("vector"))
    assert whitening.whiten(empty).count() == 0
    assert whitening.whiten(equal).count() == 0
    assert whitening.squared_deviations(empty).count() == 0
    huge = spark.createDataFrame([(1, [2**60, 0]), (2, [-(2**60), 0])], "vec_id bigint, vector array<bigint>")
    assert [r.deviation for r in whitening.squared_deviations(huge).collect()] == [None, None]
