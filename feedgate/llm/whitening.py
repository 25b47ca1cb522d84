"""Whitening of embeddings by spectral divide and conquer.

The covariance of all vectors is decomposed without an eigenvalue routine.  The symmetric
matrix, shifted by the mean of its eigenvalues, is split into its polar factors by the
QR-based dynamically weighted Halley iteration (QDWH).  The orthogonal factor is the
matrix's sign, which gives the projector onto the components above the mean.  The two
subspaces are invariant, so each is split again in the same way until only single
components are left; subspaces below the wanted components are not looked into.

Spark gathers the exact sums and the products of the centred vectors; only the matrix, whose
size depends on the vectors' length alone, reaches Spark's driver, and the components are
sent with the tasks that project the vectors.

Vectors are fixed-point (whole numbers), so their sums and deviations are exact whatever the
partitioning.  Defined results: null vectors, vectors that hold null and empty ones are left
out; vectors of each length form a table of their own; components without variance cannot
be whitened and are left out; repeated rows count each time; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sources.tables import read_table

#: Variance below this share of the whole is rounding error.
NO_VARIANCE = 1e-13


def orthogonal_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by QDWH iteration.

    ``low`` bounds the singular values from below; the weights that it gives bring every
    value between it and 1 to 1 in at most seven steps, whatever the matrix's condition.
    """
    size = len(matrix)
    found = matrix / np.linalg.norm(matrix)
    low = 1e-17
    while abs(low - 1) > 1e-15:
        root = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * found, np.eye(size)]))
        found = b / c * found + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
    return found


def invariant_subspaces(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the components above and below a value near the eigenvalues' mean."""
    size, mean = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    random, best = np.random.default_rng(0), None
    # An eigenvalue at the very shift belongs to neither side; then another shift is taken.
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        sign = orthogonal_factor(matrix - (mean + step * spread / np.sqrt(size)) * np.eye(size))
        above = round((np.trace(sign) + size) / 2)
        if not 0 < above < size:
            continue
        basis = random.standard_normal((size, above))
        for _ in range(3):
            basis = np.linalg.qr((sign @ basis[:, :above] + basis[:, :above]) / 2, mode="complete")[0]
        upper, lower = basis[:, :above], basis[:, above:]
        coupling = np.linalg.norm(lower.T @ matrix @ upper)
        if best is None or coupling < best[0]:
            best = coupling, upper, lower
        if coupling <= 1e-14 * size * np.linalg.norm(matrix):
            break
    return best[1], best[2]


def components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit vectors, as columns."""
    noise = 1e-15 * np.linalg.norm(matrix)
    values, vectors = [], []
    open_spaces = [np.eye(len(matrix))]
    while open_spaces and len(values) < count:
        basis = open_spaces.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        mean = np.trace(inner) / len(inner)
        if np.linalg.norm(inner - mean * np.eye(len(inner))) <= noise * len(inner):
            values += [mean] * len(inner)
            vectors += list(basis.T)
        else:
            upper, lower = invariant_subspaces(inner)
            open_spaces += [np.linalg.qr(basis @ lower)[0], np.linalg.qr(basis @ upper)[0]]
    order = np.argsort(values, kind="stable")[::-1][:count]
    return np.array(values)[order], np.array(vectors)[order].T


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each length and their vectors as a matrix."""
    lengths = np.asarray(column.value_lengths())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), length)


def totals(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per length of vectors: their number and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for rows, x in _by_length(batch.column(0)):
                n, total = found.get(x.shape[1], (0, 0))
                found[x.shape[1]] = n + len(rows), total + x.sum(0)
        for length, (n, total) in found.items():
            place = np.arange(length + 1)
            yield pa.record_batch([np.full(length + 1, length), place, np.append(total, n)], ["length", "place", "total"])

    parts = vectors.select("vector").mapInArrow(add, "length long, place long, total long")
    found: dict[int, dict[int, int]] = {}
    for row in parts.groupBy("length", "place").agg(F.sum("total").alias("total")).collect():
        found.setdefault(row["length"], {})[row["place"]] = row["total"]
    return {size: (sums[size], np.array([sums[i] for i in range(size)])) for size, sums in found.items()}


def covariances(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per length of vectors: the sum of the products of what ``centred`` makes of them."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                y = centred(x)
                found[x.shape[1]] = found.get(x.shape[1], 0) + y.T @ y
        for length, products in found.items():
            i, j = np.triu_indices(len(products))
            yield pa.record_batch([np.full(len(i), length), i, j, products[i, j]], ["length", "i", "j", "product"])

    parts = vectors.select("vector").mapInArrow(multiply, "length long, i long, j long, product double")
    sums = parts.groupBy("length", "i", "j").agg(F.sum("product").alias("product")).toArrow().to_pydict()
    length, i, j, product = (np.array(sums[name]) for name in ("length", "i", "j", "product"))
    found = {}
    for size in set(length.tolist()):
        of = length == size
        found[size] = np.zeros((i[of].max() + 1,) * 2)
        found[size][i[of], j[of]] = found[size][j[of], i[of]] = product[of]
    return found


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """The exact sum of (n x - total)² of each row; null beyond 64 bits."""
    away = n * x - total
    if float(np.abs(away).max()) ** 2 * x.shape[1] < 2**62:
        return (away * away).sum(1).tolist()
    exact = [sum(v * v for v in row) for row in away.tolist()]
    return [v if v < 2**63 else None for v in exact]


WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(rows: DataFrame, count: int = 8) -> DataFrame:
    """Each vector's place on the leading components, scaled to variance 1: a row per vector and component.

    ``rows``: vec_id, vector (array of whole numbers).  ``deviation`` is the exact sum of
    (n x - sum)² over the dimensions, ``explained`` the component's share of the variance and
    ``identity_error`` the largest entry of the whitened values' covariance minus the identity,
    measured over all vectors.
    """
    vectors = rows.select("vec_id", "vector").filter("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    sums = totals(vectors)

    def centred(x: np.ndarray) -> np.ndarray:
        n, total = sums[x.shape[1]]
        return x - total / n

    model = {}
    for length, products in covariances(vectors, centred).items():
        matrix = products / sums[length][0]
        values, directions = components(matrix, min(count, length))
        kept = values > NO_VARIANCE * max(np.trace(matrix), 1e-300)
        model[length] = directions[:, kept] / np.sqrt(values[kept]), values[kept] / max(np.trace(matrix), 1e-300)

    def projected(x: np.ndarray) -> np.ndarray:
        return centred(x) @ model[x.shape[1]][0]

    whitened = covariances(vectors, projected) if any(len(shares) for _, shares in model.values()) else {}
    errors = {size: float(np.abs(found / sums[size][0] - np.eye(len(found))).max()) for size, found in whitened.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows_, x in _by_length(batch.column(1)):
                (n, total), shares, values = sums[x.shape[1]], model[x.shape[1]][1], projected(x)
                each, k = np.repeat(np.arange(len(x)), len(shares)), len(shares)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows_[each])),
                        pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                        pa.array(np.full(len(each), n)),
                        pa.array(_deviations(x, n, total), pa.int64()).take(pa.array(each)),
                        pa.array(values.ravel()),
                        pa.array(np.tile(shares, len(x))),
                        pa.array(np.full(len(each), errors.get(x.shape[1], 0.0))),
                    ],
                    ["vec_id", *(c.split()[0] for c in WHITENED.split(", "))],
                )

    return vectors.mapInArrow(project, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {WHITENED}")


def fixed_point(column: str, scale: int = 1024, offset: int = 100_000) -> F.Column:
    """Vectors of finite numbers as whole multiples of 1/``scale``, moved by ``offset``; null for others."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * scale) + offset))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings on their eight leading components."""
    table = read_table(spark, base, "embeddings")
    return whiten(table.select("vec_id", fixed_point("embedding").alias("vector")))
