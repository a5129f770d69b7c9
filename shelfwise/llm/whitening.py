"""Whitening: projections of centred vectors on their principal components, each scaled to variance 1.

Components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X. Each
step is one pass over the rows, which forms a product Xp and at once its product with the
transpose, so that no column as long as the table is ever stored: a left vector is kept as
the short vector p that X maps to it. Left and right vectors are orthogonalised against all
earlier ones. The small bidiagonal matrix is then decomposed, which gives components and
deviations. What a pass brings back has the vectors' width, however many rows there are.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.scratch import new_folder, written

_NOISE = 1e-12  # singular values below this part of the largest are rounding errors


@dataclass(frozen=True)
class Components:
    """Unit ``directions`` in columns, with the variance along each and that of all dimensions."""

    centre: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    n_rows: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ (self.directions / np.sqrt(self.variances))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Add up ``of(vectors)``, an array of ``size``, over all rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += of(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["i", "v"])

    summed = rows.select("vector").mapInArrow(parts, "i int, v double").groupBy("i").agg(F.sum("v").alias("v"))
    out = np.zeros(size)
    for row in summed.collect():
        out[row.i] = row.v
    return out


def bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, enough: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (in columns) and singular values of X, largest first.

    ``product(p)`` gives the squared length of Xp and the transpose of X times Xp. Steps end
    when the first ``enough`` values no longer move, after ``width`` steps at most.
    """
    random = np.random.default_rng(0)
    right = np.zeros((width, 0))  # v_1, v_2, ...
    left = np.zeros((width, 0))  # p_1, p_2, ...: X maps them to the left vectors
    back = np.zeros((width, 0))  # the transpose of X times each left vector
    alphas: list[float] = []
    betas: list[float] = []
    v, beta = random.standard_normal(width), 0.0
    v /= np.linalg.norm(v)
    while True:
        p = v - beta * left[:, -1] if betas else v
        for _ in range(2):
            p = p - left @ (back.T @ p)
        squared, q = product(p)
        alpha = float(np.sqrt(squared))
        if alpha <= _NOISE * max(alphas, default=0.0) or alpha == 0:
            alpha, p, q = 0.0, np.zeros(width), np.zeros(width)
        else:
            p, q = p / alpha, q / alpha
        right, left, back = (np.column_stack([a, b]) for a, b in ((right, v), (left, p), (back, q)))
        alphas.append(alpha)

        small = np.diag(alphas) + np.diag(betas, 1)
        outer, values, inner = np.linalg.svd(small)
        if len(alphas) == width:
            break
        v = q - right @ (right.T @ q)
        v -= right @ (right.T @ v)
        beta = float(np.linalg.norm(v))
        if beta > _NOISE * values[0]:
            if len(alphas) >= enough and np.all(beta * np.abs(outer[-1, :enough]) <= 1e-15 * values[0]):
                break
            v /= beta
        else:  # nothing new from here: go on from any direction that is left
            beta, v = 0.0, random.standard_normal(width)
            for _ in range(2):
                v -= right @ (right.T @ v)
            v /= np.linalg.norm(v)
        betas.append(beta)
    return right @ inner.T, values


def fit_components(rows: DataFrame, n_components: int) -> Components:
    """Fit on the column ``vector`` of ``rows``: arrays of finite doubles, all of one length.

    Directions without variance are no components, so there may be fewer than asked for.
    """
    size = F.size("vector")
    shape = rows.agg(F.count("*").alias("n"), F.min(size).alias("least"), F.max(size).alias("most")).first()
    if shape.least != shape.most:
        raise ValueError(f"vectors have {shape.least} to {shape.most} components; all must have as many")
    n, width = shape.n, shape.most or 0
    if not n or not width:
        return Components(np.zeros(width), np.zeros((width, 0)), np.zeros(0), 0.0, n)

    centre = _sums(rows, lambda x: x.sum(0), width) / n
    centre = centre + _sums(rows, lambda x: (x - centre).sum(0), width) / n  # takes off what rounding left
    total = float(_sums(rows, lambda x: ((x - centre) ** 2).sum(0), width).sum()) / n

    def product(p: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            x = x - centre
            u = x @ p
            return np.append(u @ x, u @ u)

        found = _sums(rows, both, width + 1)
        return found[-1], found[:-1]

    directions, values = bidiagonalise(product, width, min(n_components, width))
    real = np.flatnonzero(values > max(values[0] * np.sqrt(width) * _NOISE, 0.0))[:n_components]
    return Components(centre, directions[:, real], values[real] ** 2 / n, total, n)


def whiten(vectors: DataFrame, n_components: int = 32, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors`` and component: its key, component (from 1), ``whitened``,
    ``explained``, ``n`` and ``identity_error``.

    ``explained`` is the component's share of all variance, and ``identity_error`` the largest
    difference between the covariance of all results and the identity matrix. Null or empty
    vectors and those with null or non-finite components take no part. Repeated rows and keys
    count each time, a null key stays, and other columns don't matter. Without rows, or if all
    vectors are equal, there are no components and the result is empty.
    """
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col(key).alias("key"), values.alias("vector")).where((F.size("vector") > 0) & ~bad)
    rows = written(usable, os.path.join(new_folder(vectors.sparkSession, "whitening"), "rows"))
    fitted = fit_components(rows, n_components)
    k = len(fitted.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        y = fitted.scores(x)
        return np.append((y.T @ y).ravel(), y.sum(0))

    found = _sums(rows, moments, k * k + k) / max(fitted.n_rows, 1)
    covariance = found[: k * k].reshape(k, k) - np.outer(found[k * k :], found[k * k :])
    error = float(np.abs(covariance - np.eye(k)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = fitted.scores(_matrix(batch.column(1))) if batch.num_rows and k else np.zeros((batch.num_rows, k))
            bounds = pa.array(np.arange(len(y) + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(bounds, pa.array(y.ravel()))], ["key", "y"]
            )

    projected = rows.mapInArrow(project, f"key {rows.schema['key'].dataType.simpleString()}, y array<double>")
    shares = F.lit([float(v / fitted.total_variance) for v in fitted.variances]).cast("array<double>")
    return projected.select("key", F.posexplode("y").alias("i", "whitened")).select(
        F.col("key").alias(key),
        (F.col("i") + 1).alias("component"),
        "whitened",
        F.get(shares, F.col("i")).alias("explained"),
        F.lit(fitted.n_rows).cast("bigint").alias("n"),
        F.lit(error).alias("identity_error"),
    )
