"""Whiten embeddings with the leading components of their covariance, found by bidiagonalisation.

Golub-Kahan-Lanczos steps multiply the centred rows X with a vector v, and the result u with
the transpose of X, in one pass over the rows.  The vectors u have an entry per row and never
leave the tasks: each is X times a short vector, and that one is kept.  All vectors are made
orthogonal to all earlier ones, so the small bidiagonal matrix has the singular values of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import new_work_dir

#: A length below this share of the first one is rounding error.
NOTHING = 1e-12
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The whole-number vectors of a batch as a matrix."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of what ``part`` returns for all rows; tasks add up their own rows first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total)], ["at", "value"])

    found = fit.mapInArrow(add, f"at long, value {kind}").groupBy("at").sum("value").collect()
    return np.array([r[1] for r in sorted(found)])


def bidiagonalise(products: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, float]], dims: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, falling, and right singular vectors (columns) of the centred rows X.

    ``products(g, c)`` gives, for u = X g, the products of u with each column of X c, with X, and with itself.
    """
    random = np.random.default_rng(0)
    right = np.zeros((dims, 0))  # the vectors v
    short, back = np.zeros((dims, 0)), np.zeros((dims, 0))  # u is X times a column of short; back holds the transpose of X times u
    matrix = np.zeros((steps, steps))
    follow, first = np.zeros(dims), None
    for k in range(steps):
        beta = float(np.linalg.norm(follow))
        if first is None or beta <= NOTHING * first:  # all that v led to is known: go on in another direction
            beta, follow = 0.0, random.normal(size=dims)
        for _ in range(2):
            follow = follow - right @ (right.T @ follow)
        v = follow / np.linalg.norm(follow)
        g = v - (beta * short[:, -1] if k else 0)
        overlap, across, square = products(g, short)
        g, across = g - short @ overlap, across - back @ overlap
        alpha = float(np.sqrt(max(square - overlap @ overlap, 0.0)))
        first = first or alpha
        if alpha <= NOTHING * first or not alpha:
            alpha, g, across = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            g, across = g / alpha, across / alpha
        right, short, back = (np.column_stack([old, new]) for old, new in ((right, v), (short, g), (back, across)))
        matrix[k, k] = alpha
        if k:
            matrix[k - 1, k] = beta
        follow = across - alpha * v
        for _ in range(2):
            follow = follow - right @ (right.T @ follow)
    _, values, turned = np.linalg.svd(matrix)
    return values, right @ turned.T


def whiten(vectors: DataFrame, components: int = 16, steps: int | None = None, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """Project vectors of whole numbers on the leading components of their covariance, scaled to unit variance.

    Mean and covariance count each distinct vector once.  Returns a row per vector and component:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean, times n squared: an exact whole number, null above 2**63 - 1),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (largest
    difference between the covariance of the distinct whitened vectors and the identity).

    Each of the ``steps`` reads the distinct vectors once.  By default there are as many as dimensions, which
    gives every component in full; wide vectors need fewer for the leading ones.  Directions without
    variance have no component.  Vectors that are null, empty, hold nulls, or don't have the most common
    length (of several, the greatest) take no part.  Ids may be null or repeated.  Other columns are left out.
    """
    folder = new_work_dir(vectors.sparkSession, "whitening")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    rows = rows.where(F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0))
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], RESULT)
    dims = lengths["dims"]
    rows = rows.where(F.size("x") == dims)
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    fit = vectors.sparkSession.read.parquet(f"{folder}/distinct")
    n = fit.count()
    sums = _summed(fit, lambda x: x.sum(axis=0), "long")
    whole, rest = np.divmod(sums, n)
    mean = rest / n  # the whole part is taken off first, so that centring loses no digits

    def products(g: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - mean
            u = centred @ g
            return np.r_[(centred @ c).T @ u, u @ centred, u @ u]

        total = _summed(fit, part)
        return total[: c.shape[1]], total[c.shape[1] : -1], float(total[-1])

    values, directions = bidiagonalise(products, dims, min(steps or dims, dims))
    trace = float(_summed(fit, lambda x: np.array([(((x - whole) - mean) ** 2).sum()]))[0]) / n
    kept = np.flatnonzero(values[:components] > NOTHING * max(values[0], 1e-300))
    variance = values[kept] ** 2 / n
    scaled = directions[:, kept] / np.sqrt(variance)

    def square(x: np.ndarray) -> np.ndarray:
        white = ((x - whole) - mean) @ scaled
        return np.r_[white.sum(axis=0), (white.T @ white).ravel()]

    if not kept.size:
        return vectors.sparkSession.createDataFrame([], RESULT)
    both = _summed(fit, square) / n
    centre, second = both[: kept.size], both[kept.size :].reshape(kept.size, -1)
    error = float(np.abs(second - np.outer(centre, centre) - np.eye(kept.size)).max())
    explained = variance / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch)
            white = ((x - whole) - mean) @ scaled
            away = n * (x - whole) - rest
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(x.shape[0]), kept.size)))
            columns = [
                ids,
                pa.array(np.tile(np.arange(1, kept.size + 1, dtype=np.int32), x.shape[0])),
                pa.array(np.full(white.size, n)),
                pa.array(np.repeat((away**2).sum(axis=1), kept.size), mask=np.repeat(~fits, kept.size)),
                pa.array(white.ravel()),
                pa.array(np.tile(explained, x.shape[0])),
                pa.array(np.full(white.size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in RESULT.split(", ")])

    return rows.mapInArrow(project, RESULT)
