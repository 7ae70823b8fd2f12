"""Whiten vectors along their main directions, found by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from catalogspark.session import cut_lineage

AT_ONCE = 4096
LARGEST = float(1 << 52)
CONVERGED, NO_SPREAD = 1e-14, 1e-6


@dataclass
class Whitening:
    """Directions (one a row) with the standard deviation of the vectors along each, and the exact sums behind the mean."""
    count: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums.astype(np.float64) / self.count

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.directions.T / self.deviations


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, of_slice) -> np.ndarray:
    """The sum over all vectors of an array that ``of_slice`` makes of some thousand at a time.

    Every task adds up its own; Spark adds the tasks' sums by place, so the session's driver gets one array.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, AT_ONCE):
                part = of_slice(matrix(batch.column("x").slice(first, AT_ONCE)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["place", "part"])
    found = rows.select("x").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    out = np.zeros(len(found))
    out[found["place"].to_numpy()] = found["part"].to_numpy()
    return out


def orthogonal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``block`` adds to ``basis``."""
    # Subtracting twice is enough against rounding; what shrinks again was rounding itself.
    for least in (1e-12 * np.linalg.norm(block), 0.5):
        left, size, _ = np.linalg.svd(block - basis @ (basis.T @ block), full_matrices=False)
        block = left[:, size > least]
    return block


def bidiagonalise(product, dims: int, wanted: int, scale: float, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of the centred vectors X, and their right singular vectors (one a column).

    Golub-Kahan-Lanczos bidiagonalisation, ``wanted`` columns at a time, so that
    equal values are all found.  V holds directions and U = XW the vectors' places
    along them; only the small matrix W is kept, so nothing as long as the table is
    stored.  A round is one pass: it brings u = Xv to the vectors and Xᵀu back.
    Both U and V are fully reorthogonalised.  UᵀXV is bidiagonal in blocks, and its
    singular vectors give those of X, to double precision.

    :param product: gives XᵀXv by a pass over all vectors.
    :param scale: the square root of the trace of XᵀX.
    """
    v = orthogonal(np.random.default_rng(seed).normal(size=(dims, wanted)), np.zeros((dims, 0)))
    basis, w, back = v, np.zeros((dims, 0)), np.zeros((dims, 0))
    while True:
        new, image = v, product(v)
        for _ in range(2):
            # Subtract what lies in U already: back is XᵀU, so the inner products need no pass.
            share = back.T @ new
            new, image = new - w @ share, image - back @ share
        squares, turn = np.linalg.eigh((new.T @ image + image.T @ new) / 2)
        keep = squares > (NO_SPREAD * scale) ** 2
        new, image = (m @ turn[:, keep] / np.sqrt(squares[keep]) for m in (new, image))
        w, back = np.concatenate([w, new], 1), np.concatenate([back, image], 1)
        left, values, right = np.linalg.svd(back.T @ basis, full_matrices=False)
        v = orthogonal(image, basis)
        if not v.size or np.linalg.norm(v.T @ back @ left[:, :wanted]) <= CONVERGED * scale:
            return values[:wanted], basis @ right[:wanted].T
        basis = np.concatenate([basis, v], 1)


def fit_whitening(rows: DataFrame, count: int, sums: np.ndarray, components: int) -> Whitening:
    """Learn from every row's vector ``x``; directions without any spread are left out."""
    mean, dims = sums.astype(np.float64) / count, len(sums)
    trace = summed(rows, lambda x: np.array([np.square(x - mean).sum()]))[0]
    if trace == 0:
        return Whitening(count, sums, np.zeros((0, dims)), np.zeros(0), 0.0)

    def product(w: np.ndarray) -> np.ndarray:
        def both_ways(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ w)
        return summed(rows, both_ways).reshape(w.shape)

    values, directions = bidiagonalise(product, dims, min(components, dims), np.sqrt(trace))
    spread = values > NO_SPREAD * np.sqrt(trace)
    return Whitening(count, sums, directions.T[spread], values[spread] / np.sqrt(count), trace / count)


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(fitted.deviations)
    middle = summed(rows, lambda x: fitted.apply(x).sum(0)) / fitted.count

    def squares(x: np.ndarray) -> np.ndarray:
        away = fitted.apply(x) - middle
        return away.T @ away
    products = summed(rows, squares) / fitted.count
    return float(np.abs(products.reshape(k, k) - np.eye(k)).max())


def squared_distance(x: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """The sum of (count * x - sums)^2 of each row, exact; NULL where it does not fit 64 bits.

    Whole numbers wrap around, so the result is right whenever the true one fits.
    """
    away = x * np.int64(count) - sums
    exact = (away * away).sum(1)
    about = np.square(x.astype(np.float64) * count - sums.astype(np.float64)).sum(1)
    return pa.array(exact, mask=about > 9.2e18)


def whiten(vectors: DataFrame, components: int = 8, scale: float = 1024.0) -> tuple[DataFrame, Whitening | None, float]:
    """Project every vector on the ``components`` directions of largest variance and scale each to variance 1.

    Entries are rounded down to whole numbers of 1 / ``scale``, so sums are exact and
    do not depend on the order in which tasks add them.  All vectors are learnt from;
    repeated rows each count.  A vector goes if it is NULL, holds a NULL or
    non-finite entry or one of 2**52 steps or more, or has another length than
    most.  Directions with less than a millionth of the whole spread are left out: a
    single vector, or only equal ones, give empty arrays.  An empty table gives an empty result and no model.

    :param vectors: ``embedding`` (array of floats) and any others.
    :return: rows of ``row`` (a struct of the other columns), ``whitened`` (array) and ``deviation`` (the squared
        distance to the mean, in steps, times the squared number of vectors; NULL beyond 64 bits); the fitted
        whitening; and the largest difference between the whitened vectors' covariance and the identity.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]
    schema = StructType([StructField("row", vectors.select(*others).schema), *StructType.fromDDL("whitened array<double>, deviation long")])
    steps = F.transform("embedding", lambda v: v.cast("double") * F.lit(float(scale)))
    usable = (vectors.select(F.struct(*others).alias("row"), steps.alias("x"))
              .filter(F.forall("x", lambda v: v.isNotNull() & (v > -LARGEST) & (v < LARGEST)) & (F.size("x") > 0)))
    size = usable.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema), None, 0.0
    rows = cut_lineage(usable.filter(F.size("x") == size["dims"]).select("row", F.transform("x", lambda v: F.floor(v)).alias("x")))
    entries = rows.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("total"))
    sums = np.array([r["total"] for r in entries.orderBy("place").collect()], np.int64)
    fitted = fit_whitening(rows, size["count"], sums, components)
    error = identity_error(rows, fitted) if len(fitted.deviations) else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(first, AT_ONCE)
                x = matrix(batch.column("x"))
                out = fitted.apply(x)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * out.shape[1], pa.int32()), pa.array(out.reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column("row"), lists, squared_distance(x, fitted.count, sums)], ["row", "whitened", "deviation"])
    return rows.mapInArrow(run, schema), fitted, error
