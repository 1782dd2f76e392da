"""Whitens vectors: projects them on the leading components of their covariance.

The leading eigenvalues are found by spectrum slicing.  A factorisation
``A - s I = L D Lᵀ`` has as many positive pivots in D as A has eigenvalues above
s, so counting pivots brackets every eigenvalue by its number.  Rayleigh
quotient iteration then closes in on it, and two more counts prove that it is
the one with that number.

Entries are made whole numbers first, so their sums are exact and do not depend
on how Spark splits the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

COMPONENTS = 32
SCALE = 64.0
OFFSET = 1_000_000
#: Entries from here on count as not finite: their sums would leave 64 bits.
MAX_ENTRY = 2.0 ** 30
_EPS = np.finfo(float).eps


def values_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``: the
    positive ones among the pivots of its shifted LDLᵀ factorisation.

    The largest entry left is the next pivot, alone if it lies on the diagonal,
    else with its mirror image: such a pair has one value of either sign."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        i = int(diagonal.argmax())
        j, k = divmod(int(np.abs(rest).argmax()), len(rest))
        if diagonal[i] >= 0.64 * abs(rest[j, k]):
            if not diagonal[i]:
                break
            pivots, above = [i], above + int(rest[i, i] > 0)
        else:
            pivots, above = [j, k], above + 1
        left = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(left, pivots)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return above


def _refined(matrix: np.ndarray, start: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenpair near ``start``, at right angles to the rows of ``found``."""
    size, eye = np.abs(matrix).max(), np.eye(len(matrix))
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    value = start
    for step in range(60):
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        # The first steps keep the shift, so that the vector turns to the nearest eigenvalue.
        if step > 2:
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) <= 4 * _EPS * size * len(matrix) ** 0.5:
                break
        try:
            vector = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 4 * _EPS * size) * eye, vector)
    return float(value), vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows.
    Equal eigenvalues get any vectors at right angles to each other; values that
    are zero but for rounding have none."""
    reach = np.abs(matrix).sum(axis=1).max()
    close, least = 64 * _EPS * reach, 1e-11 * reach
    values, vectors = [], np.zeros((0, len(matrix)))
    counts = {least: values_above(matrix, least), reach + close: 0}
    for number in range(1, min(count, counts[least]) + 1):
        low = max(s for s, above in counts.items() if above >= number)
        high = min(s for s, above in counts.items() if above < number)
        while True:
            if counts[low] == number and counts[high] == number - 1 or high - low <= close:
                value, vector = _refined(matrix, (low + high) / 2, vectors, number)
                if low - close <= value <= high + close and values_above(matrix, value - 4 * close) >= number > values_above(matrix, value + 4 * close):
                    break
                if high - low <= close:
                    raise ArithmeticError(f"eigenvalue {number} did not converge")
            middle = (low + high) / 2
            counts[middle] = values_above(matrix, middle)
            low, high = (middle, high) if counts[middle] >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


class Whitening(NamedTuple):
    """Number of vectors, exact sum of each dimension, and the components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def whole_entries(column: pa.Array) -> np.ndarray:
    """A batch's vectors as rows of whole numbers floor(64 c) + 1000000."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(SCALE * flat).astype(np.int64) + OFFSET).reshape(len(column), -1)


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    entry = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_ENTRY)
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, entry))


def _cell_sums(rows: DataFrame, vector: str, values_of) -> np.ndarray:
    """Sums over all tasks of the array that ``values_of`` gives for a batch."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = values_of(whole_entries(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], names=["cell", "value"])

    kind = "bigint" if values_of is _column_sums else "double"
    cells = rows.select(vector).mapInArrow(per_task, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(cells.collect())])


def _column_sums(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(axis=0), len(x))


def _deviations(x: np.ndarray, model: Whitening) -> np.ndarray:
    """n x - sum, exactly; as Python's unbounded integers where 50 bits are too few."""
    centre = model.sums // model.n
    near = x - centre
    if len(x) and int(np.abs(near).max()) + 1 >= (1 << 50) // model.n:
        near = near.astype(object)
    return model.n * near - (model.sums - model.n * centre)


def _projected(x: np.ndarray, model: Whitening) -> np.ndarray:
    return (_deviations(x, model) / model.n).astype(float) @ model.vectors.T / np.sqrt(model.values)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Components of all usable vectors; none without any.  Directions in which
    the vectors do not differ are left out: nothing can scale them to one."""
    rows = _usable(vectors, vector)
    sizes = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if sizes[0] is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors must have one length, not {sizes[0]} to {sizes[1]}")
    *sums, n = _cell_sums(rows, vector, _column_sums).tolist()
    sums = np.array(sums)
    # Whole numbers near the mean: their products add up without rounding.
    centre = np.round(sums / n).astype(np.int64)
    products = _cell_sums(rows, vector, lambda x: (near := (x - centre).astype(float)).T @ near).reshape(len(sums), -1)
    off = (sums - n * centre) / n
    covariance = products / n - np.outer(off, off)
    return Whitening(n, sums, *leading_eigenpairs(covariance, components), float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``whitened`` (an array, one entry for each component) and
    ``deviation`` of every usable vector.  The deviation is the exact sum over
    dimensions of (n x - sum)^2."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_entries(batch.column(1)) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            found, off = _projected(x, model), _deviations(x, model)
            # Products of the upper and lower halves fit into 64 bits where the squares may not.
            high, low = off >> 25, off & (1 << 25) - 1
            parts = [(high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1)]
            deviation = [(a << 50) + (b << 26) + c for a, b, c in zip(*(part.tolist() for part in parts), strict=True)]
            stops = pa.array(np.arange(len(x) + 1) * len(model.values), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(stops, pa.array(found.ravel())), pa.array(deviation, pa.decimal128(38, 0))], names=[key, "whitened", "deviation"])

    kind = vectors.schema[key].dataType.simpleString()
    return _usable(vectors, vector).select(key, vector).mapInArrow(per_batch, f"`{key}` {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """The largest entry by which the covariance of the whitened vectors, as
    measured over all of them, differs from the identity."""
    ensure_checkpoint_dir(vectors.sparkSession)

    def moments(x: np.ndarray) -> np.ndarray:
        found = _projected(x, model)
        return np.vstack([found.T @ found, found.sum(axis=0)])

    if not len(model.values):
        return 0.0
    sums = _cell_sums(_usable(vectors, vector), vector, moments).reshape(-1, len(model.values)) / model.n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(model.values))).max())
