"""Whitening of embedding vectors along the leading eigenvectors of their covariance, found by Jacobi-Davidson.

The covariance is never built. All that is needed of it is its product with a few vectors, which the tasks compute
from their own rows, centred first, and Spark adds up. A small subspace is grown until it holds the leading
eigenvectors: each step takes the best approximations in it (Rayleigh-Ritz), locks those whose residual is at double
precision, and for the others adds the solutions of the projected correction equations, found by a few steps of
MINRES, all columns at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.storage import saved

#: An eigenpair is locked once its residual is this small against the largest eigenvalue, for each square root of a dimension.
TOLERANCE = 8 * float(np.finfo(float).eps)
#: Steps of MINRES for each correction, and outer steps after which the search gives up.
INNER_STEPS, OUTER_STEPS = 8, 200
#: The subspace restarts from its best vectors beyond so many times the wanted number.
SUBSPACE = 3
#: Directions with less variance than this share of the largest hold rounding errors only.
NEGLIGIBLE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(vectors: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `vectors` add to the spaces of `others`, which are orthonormal."""
    sizes = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, sizes > 0] / sizes[sizes > 0]
    for _ in range(2):  # once more, against the rounding errors of the first time
        for other in others:
            vectors = vectors - other @ (other.T @ vectors)
        if not vectors.size:
            return vectors
        left, size, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, size > 1e-10]
    return vectors


def _safe(size: np.ndarray) -> np.ndarray:
    return np.where(size > 0, size, 1)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric system for each column of `right`, all advanced together."""
    x = np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    before, now = np.zeros_like(right), right / _safe(beta)
    rest, beta_now = beta.copy(), np.zeros_like(beta)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    way, way_before = np.zeros_like(right), np.zeros_like(right)
    for _ in range(steps):
        fresh = product(now) - before * beta_now
        alpha = (now * fresh).sum(axis=0)
        fresh -= now * alpha
        beta_next = np.linalg.norm(fresh, axis=0)
        # The new column of the tridiagonal matrix, turned by the two latest rotations and then by its own.
        far, middle = sin_before * beta_now, cos_before * beta_now
        near, diagonal = cos * middle + sin * alpha, cos * alpha - sin * middle
        size = np.hypot(diagonal, beta_next)
        cos_before, sin_before, cos, sin = cos, sin, np.where(size > 0, diagonal / _safe(size), 1), beta_next / _safe(size)
        way_before, way = way, (now - way * near - way_before * far) / _safe(size)
        x += way * np.where(size > 0, cos * rest, 0)
        rest = -sin * rest
        before, now, beta_now = now, fresh / _safe(beta_next), beta_next
    return x


def leading_eigenpairs(product: Product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as columns.

    `product` multiplies the matrix by the columns it is given. Eigenvalues that are zero but for rounding are left out.
    """
    wanted = min(wanted, dimensions)
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(5).standard_normal((dimensions, wanted)))
    images = product(basis)
    for _ in range(OUTER_STEPS):
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        open_pairs = min(wanted - len(values), basis.shape[1])
        residual = images[:, :open_pairs] - basis[:, :open_pairs] * ritz[:open_pairs]
        largest = max([*values[:1], *ritz[:1]])
        good = np.linalg.norm(residual, axis=0) <= TOLERANCE * np.sqrt(dimensions) * largest
        done = open_pairs if good.all() else int(good.argmin())
        # Only a leading run is locked, so that no larger eigenvalue is passed over.
        locked, values = np.hstack([locked, basis[:, :done]]), np.r_[values, ritz[:done]]
        basis, images, ritz = basis[:, done:], images[:, done:], ritz[done:]
        if len(values) == wanted:
            order = np.argsort(-values)
            order = order[values[order] > NEGLIGIBLE * largest]
            return values[order], locked[:, order]
        best = basis[:, : open_pairs - done]
        shift, kept = ritz[: best.shape[1]], np.hstack([locked, best])

        def projected(x: np.ndarray, shift: np.ndarray = shift, kept: np.ndarray = kept) -> np.ndarray:
            x = x - kept @ (kept.T @ x)
            x = product(x) - x * shift
            return x - kept @ (kept.T @ x)

        right = -residual[:, done:]
        correction = minres(projected, right - kept @ (kept.T @ right), INNER_STEPS)
        if basis.shape[1] + best.shape[1] > max(SUBSPACE * wanted, best.shape[1] * 2):
            basis, images = best, images[:, : best.shape[1]]
        more = _orthonormal(correction, locked, basis)
        if not more.shape[1]:  # the subspace is the whole space: only its rounding errors are left to mend
            basis = _orthonormal(basis, locked)
            images = product(basis)
            continue
        basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
    raise ArithmeticError(f"{wanted - len(values)} of {wanted} eigenvectors are not found after {OUTER_STEPS} steps")


@dataclass
class Whitening:
    """Where vectors are centred, and the directions and variances they are scaled by."""

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def finite(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def _rows(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], dimensions: int, shape: tuple[int, int]) -> np.ndarray:
    """The sum over all rows of what `part` makes of some of them, a matrix of `shape`."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(_rows(batch, dimensions))
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "value": total.ravel()})

    sums = vectors.mapInArrow(partial, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape[0] * shape[1])
    result[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return result.reshape(shape)


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of all rows of `vector`, an array of finite doubles of one length; none without rows."""
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("dimensions")).first()
    if not size["n"]:
        return None
    n, dimensions = size["n"], size["dimensions"]
    mean = _summed(vectors, lambda rows: rows.sum(axis=0)[None], dimensions, (1, dimensions))[0] / n
    # The mean is rounded, which matters where it is large against the spread: take what is left of it off as well.
    left = _summed(vectors, lambda rows: (rows - mean).sum(axis=0)[None], dimensions, (1, dimensions))[0] / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean - left
            return centred.T @ (centred @ columns)

        return _summed(vectors, part, dimensions, columns.shape) / n

    total = _summed(vectors, lambda rows: np.square(rows - mean - left).sum(keepdims=True), dimensions, (1, 1))[0, 0] / n
    if not total:
        return Whitening(n, mean, np.zeros((dimensions, 0)), np.zeros(0), 0.0, 0.0)
    variances, directions = leading_eigenpairs(product, dimensions, components)
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max()
    return Whitening(n, mean + left, directions, variances, total, float(error))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose `vector` can be fitted.

    Vectors that are null or empty, or hold null or non-finite numbers, take no part, nor do those of another length
    than most (of equally many, the longer).
    """
    usable = vectors.where(finite(F.col("vector")))
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size("vector") == (size["size"] if size else 0))


def squared_deviations(vectors: DataFrame) -> DataFrame:
    """`vectors` with `deviation`, exact: the sum over all dimensions of (n * x - S)^2.

    `vector` holds whole numbers, usable ones of one length; n is the number of rows and S the dimension's sum. The
    result is null where it exceeds a bigint.
    """
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    n, *sums = vectors.agg(F.count(F.lit(1)), *(F.sum(F.col("vector")[i].cast("decimal(28,0)")) for i in range(size))).first()
    total = F.array(*(F.lit(s).cast("decimal(38,0)") for s in sums)).cast("array<decimal(38,0)>")

    def squared(x: Column, s: Column) -> Column:
        from_mean = (x.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - s).cast("decimal(38,0)")
        return F.try_multiply(from_mean, from_mean).cast("decimal(38,0)")

    zero = F.lit(0).cast("decimal(38,0)")
    summed = F.aggregate(F.zip_with("vector", total, squared), zero, lambda a, b: F.try_add(a, b).cast("decimal(38,0)"))
    return vectors.withColumn("deviation", summed.try_cast("bigint"))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each row's coordinates along the leading `components`, scaled to variance one and uncorrelated.

    One row for each usable row of `vectors` (see `usable_vectors`) and each component, with its other columns and
    `component` (from 1 by falling variance), `n` (the number of vectors), `whitened`, `explained` (the component's
    share of all variance) and `identity_error` (how far the covariance of the results is from the identity, at most).
    Columns with these names are replaced. All usable rows are fitted; repeated ones count each time. Directions
    without variance give no component, so equal vectors, or a single one, give no rows.
    """
    results = {"component": "int", "n": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    usable = saved(usable_vectors(vectors.drop(*results).withColumn("vector", F.col("vector").cast("array<double>"))))
    kept = [name for name in usable.columns if name != "vector"]
    schema = usable.select(*kept, *(F.lit(None).cast(kind).alias(name) for name, kind in results.items())).schema
    model = fit(usable.select("vector"), components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    count, scaled = len(model.variances), model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_rows(batch, len(model.mean)) - model.mean) @ scaled
            rows = len(values)
            others = batch.select(kept).take(pa.array(np.repeat(np.arange(rows), count)))
            made = [
                np.tile(np.arange(1, count + 1, dtype=np.int32), rows),
                np.full(rows * count, model.rows),
                values.ravel(),
                np.tile(model.variances / model.total_variance, rows),
                np.full(rows * count, model.identity_error),
            ]
            yield pa.RecordBatch.from_arrays([*others.columns, *map(pa.array, made)], [*kept, *results])

    return usable.mapInArrow(project, schema)
