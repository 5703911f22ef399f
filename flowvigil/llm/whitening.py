"""Whitening of embeddings along their leading principal components.

Spark gathers the covariance; its size follows the dimension of the vectors, not
their number.  Leading eigenvalues are found by slicing the spectrum: the signs
in an LDL' factorization of the covariance minus a shift tell how many
eigenvalues lie above the shift.  Such counts close in on one eigenvalue after
another, Rayleigh quotient iteration then finds it to full precision, and two
more counts confirm its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.llm.storage import map_batches, stored

SCALE = 256
COMPONENTS = 4
MOST_DIMENSIONS = 8192
_SAFE = 2.0**62


class Components(NamedTuple):
    """Leading eigenvalues of a covariance, largest first, and their unit vectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    By Sylvester's law of inertia they are as many as the positive pivots of an
    LDL' factorization of the shifted matrix.  Pivots are single entries of the
    diagonal, or pairs where all of those are small against the rest.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        k = int(diagonal.argmax())
        away = np.abs(left - np.diag(np.diag(left)))
        i, j = divmod(int(away.argmax()), len(left))
        if not max(diagonal[k], away[i, j]):
            break
        if diagonal[k] >= 0.64 * away[i, j]:
            above += int(left[k, k] > 0)
            rest = np.delete(np.arange(len(left)), k)
            column = left[rest, k]
            left = left[np.ix_(rest, rest)] - np.outer(column, column / left[k, k])
        else:  # such a pair has one positive and one negative eigenvalue
            above += 1
            rest = np.delete(np.arange(len(left)), [i, j])
            columns = left[np.ix_(rest, [i, j])]
            left = left[np.ix_(rest, rest)] - columns @ np.linalg.solve(left[np.ix_([i, j], [i, j])], columns.T)
    return above


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors already found."""
    size = len(matrix)
    tiny = np.finfo(float).eps * np.abs(matrix).max()
    aside = lambda v: v - found @ (found.T @ v)
    vector = aside(aside(np.random.default_rng(size).standard_normal(size)))
    vector /= np.linalg.norm(vector)
    best, value, low = np.inf, shift, (shift, vector)
    for step in range(30):
        try:
            new = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            new = np.linalg.solve(matrix - (value + 2 * tiny) * np.eye(size), vector)
        new = aside(aside(new / np.linalg.norm(new)))
        vector = new / np.linalg.norm(new)
        quotient = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - quotient * vector)
        if error < best:
            best, low = error, (quotient, vector)
        elif step > 3:
            break
        value = quotient if step else shift  # a second step from the shift settles on the nearest eigenvalue
    return low


def leading_components(matrix: np.ndarray, count: int) -> Components:
    """The ``count`` largest eigenvalues of a covariance, or fewer if the others are zero."""
    size, scale = len(matrix), float(np.trace(matrix))
    none = Components(np.zeros(0), np.zeros((size, 0)))
    if not scale > 0:
        return none
    matrix = matrix / scale  # eigenvalues now lie between 0 and 1
    close = 64 * size * np.finfo(float).eps
    count = min(count, eigenvalues_above(matrix, close))
    values, vectors = none
    for number in range(1, count + 1):
        low, high = 0.0, float(values[-1]) + close if number > 1 else 1 + close
        above_low, above_high = size, number - 1
        while True:
            # one eigenvalue left between the bounds, or several too close to tell apart
            if high - low <= close or (above_low == number and above_high == number - 1):
                value, vector = _refine(matrix, (low + high) / 2, vectors)
                sure = eigenvalues_above(matrix, value - close) >= number > eigenvalues_above(matrix, value + close)
                if sure or high - low <= close:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return Components(values * scale, vectors)


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix."""
    flat = column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(flat) else 0)


def _added_up(vectors: DataFrame, size: int, products: Callable) -> np.ndarray:
    """The sum of ``products(x)``, a matrix of ``size`` rows, over all batches of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = products(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            rows = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), rows], names=["row", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)), strict=True):
                total[row] = total[row] + sums if row in total else sums
        if total:
            columns = [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "sums"])

    schema = "row int, sums array<double>"
    parts = vectors.select("x").transform(map_batches, add, schema).repartition("row").transform(map_batches, merge, schema)
    return np.array([r.sums for r in parts.orderBy("row").collect()])


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """The exact sum over dimensions of ``(n * x - sums) ** 2`` for each row of whole numbers."""
    most = max(float(np.abs(x).max(initial=0)) * n, max(map(abs, sums), default=0)) * 2
    if most * most * max(len(sums), 1) < _SAFE:
        apart = n * x - np.array(sums, np.int64)
    else:  # beyond 64 bits, with Python's own integers
        apart = n * x.astype(object) - np.array(sums, object)
    return (apart * apart).sum(axis=1).tolist()


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each vector: one row for each ``vec_id`` and ``component``.

    Entries are put on a grid first, ``x = floor(256 * c)``, as whole numbers of 64
    bits.  The mean and the covariance cover each distinct ``x`` vector once, so
    repeated rows carry no extra weight; ``n`` is how many there are.  Component 1
    has the largest variance.  ``whitened`` is the coordinate along the component
    over its standard deviation, ``explained`` the component's share of all
    variance, and ``deviation`` the exact squared distance from the mean in whole
    numbers, ``n`` squared times as large (null from 39 digits on).
    ``identity_error`` is measured on the whitened vectors: the largest difference
    between an entry of their covariance and the identity matrix.

    Vectors that are null or empty, or hold null or non-finite entries, take no
    part.  Components without variance have no rows, so equal vectors give none.
    All vectors must have one length, of 8192 at most.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    rows = embeddings.where(finite & (F.size("embedding") > 0)).select("vec_id", grid.alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    about = distinct.agg(F.count("*").alias("n"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    n, size = about.n, about.most or 0
    if n and about.least != size:
        raise ValueError(f"the vectors have different lengths, from {about.least} to {size}")
    if size > MOST_DIMENSIONS:
        raise ValueError(f"vectors of {size} entries; their covariance would be too large, {MOST_DIMENSIONS} is the limit")
    schema = (
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    if not n:
        return spark.createDataFrame([], schema)

    # exact sums: the halves of 64-bit numbers add up without overflow
    halves = [F.transform("x", lambda c: F.shiftright(c, 32)), F.transform("x", lambda c: c.bitwiseAND(0xFFFFFFFF))]
    high, low = (
        {r.at: r.total for r in distinct.select(F.posexplode(h).alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total")).collect()}
        for h in halves
    )
    sums = [(high[i] << 32) + low[i] for i in range(size)]
    mean = np.array([s / n for s in sums])
    centred = lambda x: x - mean
    covariance = _added_up(distinct, size, lambda x: centred(x).T @ centred(x)) / n
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)
    to_white = vectors / np.sqrt(values)
    white = lambda x: centred(x) @ to_white
    measured = _added_up(distinct, k, lambda x: white(x).T @ white(x)) / n
    error = float(np.abs(measured - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            rows = batch.num_rows
            exact = [Decimal(d) if d < 10**38 else None for d in _deviation(x, n, sums)] if rows else []
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                    pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()),
                    pa.array(np.full(rows * k, n)),
                    pa.array(exact, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(rows), k))),
                    pa.array((white(x) if rows else np.zeros((0, k))).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * k, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(F.col("vec_id").cast("long"), "x").transform(map_batches, project, schema)
