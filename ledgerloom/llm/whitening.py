"""Whitening of vectors: their leading principal components, each scaled to unit variance.

The components are eigenvectors of the covariance, which is never formed: a pass over the vectors multiplies it
with a block of vectors, centring each row first.  The Jacobi-Davidson method keeps a small subspace.  In each step
it takes the best approximations from it (Rayleigh-Ritz), locks those whose residual has reached
double precision, and for the others solves the correction equation, projected off the locked components and the
approximation itself, by a few steps of MINRES.  The corrections extend the subspace.  One pass serves all open
components, so that the number of passes does not grow with their number.

Entries are held as whole multiples of 1/256 (``steps``), so that sums are exact in any order and copies stay copies.
Repeated vectors count once in mean and covariance.  Vectors that are null or hold entries that are null, infinite or no
numbers are left out, and so are those of another length than most.  Components without variance are not reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

STEP = 256
MINRES_STEPS = 4
#: The subspace is cut back to its best vectors beyond this size.
SUBSPACE = 40
#: Steps without a better residual after which rounding errors are all that is left.
STALE_STEPS = 12
#: Partial sums of more partitions than this are added up in tasks before they reach the driver.
PARTIAL_SUMS = 64


class Components(NamedTuple):
    """The principal components (rows of ``vectors``) by falling ``variances``, and what they were fitted on."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def steps(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``x``, the entries in whole steps, of all usable vectors."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("c"))
    usable = F.forall("c", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.filter(F.coalesce(usable, F.lit(False)) & (F.size("c") > 0))
    length = rows.groupBy(F.size("c").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("c") == (length["length"] if length else 0))
    return rows.select("vec_id", F.transform("c", lambda c: F.floor(c * STEP).cast("long")).alias("x"))


def summed(parts: DataFrame, n_parts: int) -> np.ndarray:
    """The sum of ``total``, one row of numbers per partition, with at most the root of their number on the driver."""
    kind = parts.schema["total"].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = matrix(batch.column(0)).sum(axis=0)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": pa.array([total])})

    if n_parts > PARTIAL_SUMS:
        parts = parts.repartition(isqrt(n_parts)).mapInArrow(add, f"total array<{kind}>")
    return np.sum([np.array(r["total"]) for r in parts.collect()], axis=0)


class Covariance:
    """The covariance of the distinct vectors ``x`` as an operator."""

    def __init__(self, fit: DataFrame):
        self.fit, self.parts = fit, fit.rdd.getNumPartitions()

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield pa.RecordBatch.from_pydict({"total": pa.array([np.r_[batch.num_rows, matrix(batch.column(0)).sum(axis=0)]])})

        total = summed(fit.mapInArrow(totals, "total array<long>"), self.parts)
        self.rows, self.sums = int(total[0]), total[1:]
        self.mean = self.sums / self.rows

    def times(self, block: np.ndarray, with_trace: bool = False) -> np.ndarray:
        """The covariance times the columns of ``block``; with ``with_trace`` also its trace."""
        mean = self.mean

        def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, squares = np.zeros(block.shape), 0.0
            for batch in batches:
                if batch.num_rows:
                    centred = matrix(batch.column(0)) - mean
                    total += centred.T @ (centred @ block)
                    squares += float((centred**2).sum()) if with_trace else 0.0
            yield pa.RecordBatch.from_pydict({"total": pa.array([np.r_[squares, total.ravel()]])})

        total = summed(self.fit.mapInArrow(product, "total array<double>"), self.parts) / self.rows
        out = total[1:].reshape(block.shape)
        return (out, total[0]) if with_trace else out


def orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal base of what the columns of ``block`` add to those of ``basis``."""
    for _ in range(3):
        block = block - basis @ (basis.T @ block)
        size = np.linalg.norm(block, axis=0)
        block = block[:, size > 1e-300] / size[size > 1e-300]
        if block.shape[1]:
            q, r = np.linalg.qr(block)
            block = q[:, np.abs(np.diag(r)) > 1e-10]
    return block


def corrections(times, approx: np.ndarray, values: np.ndarray, locked: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Approximate solutions of the projected correction equations of all open components, by MINRES side by side.

    Equation ``k`` is ``P (A - values[k]) P t = -residual[:, k]`` with ``P`` the projection off ``approx[:, k]`` and ``locked``.
    """

    def project(t: np.ndarray) -> np.ndarray:
        for _ in range(2):
            t = t - locked @ (locked.T @ t)
            t = t - approx * (approx * t).sum(axis=0)
        return t

    def shifted(t: np.ndarray) -> np.ndarray:
        return project(times(t) - values * t)

    right = project(-residual)
    beta = np.linalg.norm(right, axis=0)
    beta = np.where(beta > 0, beta, 1)
    v, before = right / beta, np.zeros_like(right)
    t = np.zeros_like(right)
    d1, d2 = np.zeros_like(right), np.zeros_like(right)
    c, s, c1, s1 = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    left, off = beta.copy(), np.zeros_like(beta)
    for _ in range(MINRES_STEPS):
        w = shifted(v) - off * before
        alpha = (w * v).sum(axis=0)
        w = w - alpha * v
        after = np.linalg.norm(w, axis=0)
        # rotate the new column of the tridiagonal matrix into triangular form
        e, middle = s1 * off, c1 * off
        d, diagonal = c * middle + s * alpha, -s * middle + c * alpha
        size = np.hypot(diagonal, after)
        size = np.where(size > 0, size, 1)
        c1, s1, c, s = c, s, diagonal / size, after / size
        direction = (v - d * d1 - e * d2) / size
        t = t + left * c * direction
        left = -left * s
        d2, d1 = d1, direction
        before, v, off = v, w / np.where(after > 0, after, 1), after
    return project(t)


def principal_components(fit: DataFrame, wanted: int = 4) -> Components | None:
    """The ``wanted`` leading components of the distinct vectors ``x`` of ``fit``; None without any vector."""
    if fit.isEmpty():
        return None
    covariance = Covariance(fit)
    size = len(covariance.sums)
    wanted = min(wanted, size)
    basis = orthonormal(np.random.default_rng(0).standard_normal((size, min(size, 2 * wanted))), np.zeros((size, 0)))
    image, trace = covariance.times(basis, with_trace=True)
    precision = 4 * size * np.finfo(float).eps  # of residuals, in relation to the largest eigenvalue
    best, stale = np.inf, 0
    while stale < STALE_STEPS:
        small = basis.T @ image
        values, ritz = np.linalg.eigh((small + small.T) / 2)
        values, ritz = values[::-1], ritz[:, ::-1]
        approx, applied = basis @ ritz, image @ ritz
        residual = applied - approx * values
        error = np.linalg.norm(residual[:, :wanted], axis=0)
        done = error <= precision * max(values[0], 1e-300)
        best, stale = (error.max(), 0) if error.max() < best else (best, stale + 1)
        if done.all() or basis.shape[1] == size:
            break
        if basis.shape[1] + wanted > SUBSPACE:
            basis, image = approx[:, :2 * wanted], applied[:, :2 * wanted]
        open_ = np.flatnonzero(~done)
        more = corrections(covariance.times, approx[:, open_], values[open_], approx[:, :wanted][:, done], residual[:, open_])
        more = orthonormal(more, basis)
        if not more.shape[1]:  # nothing left that double precision can tell from the subspace
            break
        basis, image = np.c_[basis, more], np.c_[image, covariance.times(more)]
    kept = np.flatnonzero(values[:wanted] > 1e-12 * max(trace, 1e-300))
    values, vectors = values[kept], approx[:, kept]
    if not len(kept):
        return Components(covariance.rows, covariance.sums, values, vectors.T, trace, 0.0)
    white = vectors / np.sqrt(values)
    identity = white.T @ covariance.times(white)
    return Components(covariance.rows, covariance.sums, values, vectors.T, trace, float(np.abs(identity - np.eye(len(kept))).max()))


def whiten(vectors: DataFrame, wanted: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Components | None]:
    """Per usable row ``vec_id``, ``deviation`` and ``whitened``, its coordinates on the components; and the components.

    ``deviation`` is the exact sum of squares of ``n * x - S`` for the ``n`` distinct vectors and their sums ``S`` (null beyond 38 digits).
    """
    x = stored(steps(vectors, id_col, vector_col), "steps")
    found = principal_components(stored(x.select("x").distinct(), "distinct"), wanted)
    schema = f"vec_id {x.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if found is None:
        return x.sparkSession.createDataFrame([], schema), None
    scaled = found.vectors.T / np.sqrt(found.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch.column(1))
            bound = found.rows * int(np.abs(rows).max()) + int(np.abs(found.sums).max())
            exact = np.int64 if bound**2 * rows.shape[1] < 2**63 else object  # Python's integers have no limit
            apart = found.rows * rows.astype(exact) - found.sums.astype(exact)
            white = (rows - found.sums / found.rows) @ scaled
            squares = [Decimal(int(d)) if d < 10**38 else None for d in (apart * apart).sum(axis=1)]
            offsets = pa.array(np.arange(len(rows) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(squares, pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])

    return x.mapInArrow(project, schema), found
