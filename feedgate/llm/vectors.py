"""Embedding vectors between Spark's columns and numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(column: str = "embedding") -> F.Column:
    """True for vectors that have a direction: not null, not zero, every component finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of a column, a row each, in double precision; all have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sampled(vectors: DataFrame, count: int) -> np.ndarray:
    """About ``count`` unit vectors of ``embedding``, spread over the table, for fitting an index."""
    total = vectors.count()
    picked = vectors.filter(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < 1_000_000 * count / max(total, 1))
    # Copies are picked together; the limit keeps a large group of them from filling the driver.
    rows = picked.select("embedding").limit(2 * count).toArrow()["embedding"]
    found = matrix(rows) if len(rows) else np.zeros((0, 1))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def kmeans(points: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centres of at most ``count`` clusters."""
    rng = np.random.default_rng(0)
    centres = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(steps):
        nearest = nearest_centre(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.einsum("ij,ij->i", centres, centres) - 2 * points @ centres.T).argmin(axis=1)
