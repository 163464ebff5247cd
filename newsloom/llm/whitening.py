"""Whitening of embeddings: uncorrelated components of unit variance.

The leading eigenvectors of the covariance come from a block Jacobi-Davidson
method. It never forms the covariance; it only asks for its product with a few
vectors, which is one pass over the centred vectors. Between passes the driver
holds a few columns as long as one embedding, whatever the number of rows.

Vectors are fitted on whole numbers, so counts, sums and deviations are exact.
Equal vectors count once, which keeps a much repeated one from bending the axes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.tables import table
from newsloom.sources.store import snapshot

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
LARGEST = 2.0 ** 52  # beyond it a double has no room for the fraction that is cut
INNER_STEPS = 4
MOST_ROUNDS = 60
ROWS_AT_ONCE = 1 << 14


class Whitening(NamedTuple):
    """Fitted axes: ``axes`` has one column per component, by falling variance."""
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``vec_id, x``: the usable vectors, in steps of 1/64 above an offset.

    Null vectors and those with a null, non-finite or immense entry are left
    out, as are vectors of another length than most have.
    """
    entry = vectors[vector_col].cast("array<double>")
    # Not a number counts as larger than all others.
    sound = F.forall(entry, lambda c: F.coalesce(F.abs(c) * STEPS_PER_UNIT < LARGEST, F.lit(False)))
    steps = F.transform(entry, lambda c: F.floor(c * STEPS_PER_UNIT) + F.lit(OFFSET).cast("long"))
    usable = vectors.filter(entry.isNotNull() & (F.size(entry) > 0)).filter(sound) \
        .select(vectors[id_col].alias("vec_id"), steps.alias("x"))
    common = usable.groupBy(F.size("x").alias("length")).count() \
        .orderBy(F.desc("count"), F.desc("length")).first()
    return usable.filter(F.size("x") == (common["length"] if common else 0))


def matrices(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[np.ndarray]:
    """The vectors of Arrow batches as the rows of integer matrices."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.column(column).slice(at, ROWS_AT_ONCE)
            yield part.flatten().to_numpy().reshape(len(part), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all rows; ``part`` takes a matrix and gives an array of fixed size.

    Each task sends one array, and Spark adds them up position by position.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in matrices(batches):
            found = part(x)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.ravel()])})

    rows = (vectors.select("x").mapInArrow(run, f"part array<{kind}>")
            .select(F.posexplode("part").alias("at", "value"))
            .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)") if kind == "bigint"
                                     else F.col("value")).alias("value")).collect())
    return np.array([int(r["value"]) if kind == "bigint" else r["value"]
                     for r in sorted(rows, key=lambda r: r["at"])], object if kind == "bigint" else float)


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, side by side."""
    tiny = np.finfo(float).tiny
    size = np.linalg.norm(right, axis=0)
    now, before = right / np.maximum(size, tiny), np.zeros_like(right)
    out, way, way_before = (np.zeros_like(right) for _ in range(3))
    cos, cos_before = np.ones((2, right.shape[1]))
    sin, sin_before = np.zeros((2, right.shape[1]))
    left = size.copy()
    for _ in range(steps):
        image = apply(now)
        alpha = (now * image).sum(axis=0)
        after = image - alpha * now - size * before
        grown = np.linalg.norm(after, axis=0)
        turned = cos * alpha - cos_before * sin * size
        length = np.maximum(np.hypot(turned, grown), tiny)
        step = (now - sin_before * size * way_before
                - (sin * alpha + cos_before * cos * size) * way) / length
        cos_before, sin_before, cos, sin = cos, sin, turned / length, grown / length
        out = out + cos * left * step
        left = -sin * left
        way_before, way = way, step
        before, now, size = now, after / np.maximum(grown, tiny), grown
    return out


def added_basis(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``new`` adds to ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # once more, against rounding
        new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10]
    return new[:, :basis.shape[0] - basis.shape[1]]


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int,
                       wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their vectors of a symmetric matrix known by its products.

    Each round takes the best vectors of the subspace so far (Rayleigh-Ritz),
    locks those whose residual is down to rounding, and widens the subspace by
    a correction for each of the others. A subspace that has grown too wide
    shrinks to its best vectors.
    """
    widest = min(dims, 6 * wanted)
    basis = added_basis(np.zeros((dims, 0)), np.random.default_rng(0).standard_normal((dims, wanted)))
    images = product(basis)
    best = np.inf
    for _ in range(MOST_ROUNDS):
        values, turns = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors, moved = basis @ turns[:, :wanted], images @ turns[:, :wanted]
        rest = moved - vectors * values[:wanted]
        sizes = np.linalg.norm(rest, axis=0)
        open_ = sizes > dims * np.finfo(float).eps * max(values[0], 0)
        if not open_.any() or basis.shape[1] == dims:
            break
        if basis.shape[1] + open_.sum() > widest and widest < dims:
            keep = turns[:, :2 * wanted]
            basis, images = basis @ keep, images @ keep

        def corrected(z: np.ndarray) -> np.ndarray:
            z = z - vectors @ (vectors.T @ z)
            z = product(z) - values[:wanted][open_] * z
            return z - vectors @ (vectors.T @ z)

        new = added_basis(basis, minres(corrected, -rest[:, open_], INNER_STEPS))
        if not new.shape[1] or (sizes.max() > best / 2 and sizes.max() < 1e-12 * values[0]):
            break  # rounding in the sums over all rows allows no better
        best = min(best, sizes.max())
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    else:
        raise ArithmeticError(f"eigenvectors did not settle in {MOST_ROUNDS} rounds")
    return values[:wanted], vectors


def fit(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Axes of the distinct vectors in ``x``; None if there are none."""
    distinct = snapshot(spark, vectors.select("x").distinct(), "distinct-vectors")
    counted = summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if not len(counted):
        return None
    *sums, n = counted.tolist()
    mean = np.array([s / n for s in sums])

    def product(z: np.ndarray) -> np.ndarray:
        return summed(distinct, lambda x: (c := x - mean).T @ (c @ z), "double").reshape(z.shape) / n

    variance = summed(distinct, lambda x: ((x - mean) ** 2).sum(axis=0), "double").sum() / n
    values, axes = leading_eigenpairs(product, len(mean), min(components, len(mean)))
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    values = np.where(values > len(mean) * np.finfo(float).eps * variance, values, 0)
    fitted = Whitening(n, sums, axes, values, variance, 0.0)
    spread = int((values > 0).sum())

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([np.ones(len(x)), whitened(fitted, x)[:, :spread]])
        return white.T @ white

    second = summed(distinct, moments, "double").reshape(spread + 1, spread + 1) / n
    error = np.abs(second[1:, 1:] - np.outer(second[0, 1:], second[0, 1:]) - np.eye(spread))
    return fitted._replace(identity_error=float(error.max(initial=0)))


def whitened(fitted: Whitening, x: np.ndarray) -> np.ndarray:
    """One row of components for each vector; not a number where a component has no variance."""
    mean = np.array([s / fitted.n for s in fitted.sums])
    scale = np.sqrt(np.where(fitted.variances > 0, fitted.variances, np.nan))
    return (x - mean) @ fitted.axes / scale


def deviations(fitted: Whitening, x: np.ndarray) -> list[int]:
    """The squared distance of each vector from the mean, times the square of ``n``, exact."""
    widest = max(int(np.abs(x).max(initial=0)) * fitted.n, max(map(abs, fitted.sums))) * 2
    exact = np.int64 if widest ** 2 * x.shape[1] < 1 << 63 else object
    if exact is object:
        # The distance itself is far smaller than the numbers it is made of.
        far = int(np.abs(x - np.array([s / fitted.n for s in fitted.sums])).max(initial=0) + 2) * fitted.n
        if far ** 2 * x.shape[1] < 1 << 63 and widest < 1 << 63:
            exact = np.int64
    apart = x.astype(exact) * fitted.n - np.array(fitted.sums, exact)
    return (apart * apart).sum(axis=1).tolist()


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``.

    One row for each usable vector and component, repeated rows included.
    ``deviation`` is a decimal. ``whitened`` is null for a component without
    variance, as when there are fewer distinct vectors than components.
    Vectors of fewer entries have fewer components. No usable vector gives an
    empty result.
    """
    usable = snapshot(spark, whole_vectors(vectors, id_col, vector_col), "whole-vectors")
    id_type = usable.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    fitted = fit(spark, usable, components)
    if fitted is None:
        return spark.createDataFrame([], schema)
    k = len(fitted.variances)
    explained = fitted.variances / max(fitted.total_variance, np.finfo(float).tiny)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                x = next(matrices([part]))
                owner = pa.array(np.repeat(np.arange(len(x)), k))
                far = pa.array(deviations(fitted, x), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part.column("vec_id").take(owner),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(x) * k, fitted.n)),
                    "deviation": far.take(owner),
                    "whitened": pa.array(whitened(fitted, x).ravel(), from_pandas=True),
                    "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(x) * k, fitted.identity_error))})

    return usable.mapInArrow(run, schema)


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The 16 leading whitened components of every embedding.

    ``deviation`` is a long here, and null where it has outgrown one.
    """
    rows = whiten(spark, table(spark, root, "embeddings"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
