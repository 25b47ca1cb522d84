"""Approximate nearest neighbours by inner product with a hash-prefix forest.

Every tree hashes each vector to a long bit string and keeps the strings sorted, so
the vectors that share a prefix with a query lie side by side.  A query starts at long
prefixes in all trees at once and ascends to shorter ones, which match more vectors.
It stops when a vector as near as the worst one that it holds would have been met,
with the wanted probability, in one of the trees.  Where near vectors stand out it
stops early; where none does it looks at much of the index, so recall holds either way.

For the inner product, vectors get one more component that makes them equally long:
then the angle to a query follows the inner product.

The index is dealt to shards of bounded size and queries to blocks; every block is
answered by every shard and the shards' answers are merged.

Defined results: vectors that are null, zero or hold null or non-finite components,
or whose length is not the table's most common one, take no part; equal scores come in
order of ``vec_id``; repeated rows are vectors of their own; an empty table gives no
rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.llm.storage import saved
from feedgate.llm.vectors import matrix, usable
from feedgate.sources.tables import read_table

NEIGHBOURS = 20
TREES = 96
#: Prefix lengths of the ascent, at most 32.
LEVELS = (32, 26, 21, 17, 14, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 0)
#: Probability of meeting a vector as near as the last neighbour.
FOUND = 0.93
SHARD_ROWS, BLOCK_ROWS = 16_384, 1_024
#: Queries whose matches are looked up together.
LOOKED_UP = 128
#: A query table's share: every row whose id it divides.
QUERY_EVERY = 20


class PrefixForest:
    """Sorted hash strings of a shard's vectors, a row per tree."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.vectors, self.longest = vectors, longest
        self.planes = np.random.default_rng(3).normal(size=(vectors.shape[1] + 1, TREES * 32))
        short = np.sqrt(np.maximum(0, longest**2 - np.einsum("ij,ij->i", vectors, vectors)))
        strings = self._strings(np.concatenate([vectors, short[:, None]], axis=1))
        self.order = strings.argsort(axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        rows = [np.packbits(vectors[k : k + 1024] @ self.planes > 0, axis=1) for k in range(0, len(vectors), 1024)]
        return np.ascontiguousarray(np.concatenate(rows).view(">u4").T).astype(np.int64)

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each query's nearest vectors (positions, scores); ``own`` is its own position or -1."""
        strings = self._strings(np.concatenate([queries, np.zeros((len(queries), 1))], axis=1))
        lengths = np.linalg.norm(queries, axis=1) * self.longest
        answers = []
        for at in range(0, len(queries), LOOKED_UP):
            begins, ends = self._matches(strings[:, at : at + LOOKED_UP])
            for k in range(begins.shape[2]):
                answers.append(self._ascend(queries[at + k], lengths[at + k], own[at + k], begins[:, :, k], ends[:, :, k], ids, count))
        return answers

    def _matches(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By level, tree and query: where the vectors that share the query's prefix begin and end in ``order``."""
        first = np.stack([strings >> (32 - level) << (32 - level) for level in LEVELS], axis=1)
        after = first + np.array([1 << (32 - level) for level in LEVELS])[:, None]
        return tuple(np.stack([np.searchsorted(s, x) for s, x in zip(self.strings, side)], axis=1) for side in (first, after))

    def _ascend(
        self, query: np.ndarray, length: float, own: int, begins: np.ndarray, ends: np.ndarray, ids: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """One query's nearest vectors; ``begins`` and ``ends`` tell its matches by level and tree."""
        sizes = ends - begins
        # All trees in one row, each with its matches side by side.
        order, begins = self.order.ravel(), begins + np.arange(TREES) * len(self.vectors)
        seen = np.zeros(len(self.vectors), bool)
        if own >= 0:
            seen[own] = True
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for level, first, size in zip(LEVELS, begins, sizes):
            if level and size.sum() < 2 * count:
                continue
            before = seen.copy()
            for k in range(0, TREES, 32):  # a third of the trees at a time, as each may match the whole shard
                few = size[k : k + 32]
                seen[order[np.repeat(first[k : k + 32] - few.cumsum() + few, few) + np.arange(few.sum())]] = True
            # A shorter prefix matches all that a longer one did, so only what it adds is scored.
            new = np.flatnonzero(seen != before)
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, np.einsum("ij,j->i", self.vectors.take(new, axis=0), query)])
            if len(rows) < count and level:
                continue
            if len(rows) > count:
                worst = np.partition(scores, len(rows) - count)[len(rows) - count]
                rows, scores = rows[scores >= worst], scores[scores >= worst]
            angle = np.arccos(np.clip(scores.min() / length, -1, 1)) if len(rows) else 0
            if not level or (1 - (1 - angle / np.pi) ** level) ** TREES <= 1 - FOUND:
                best = np.lexsort((ids[rows], -scores))[:count]
                return rows[best], scores[best]


def nearest(queries: DataFrame, vectors: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest vectors, without its own row.

    Both tables have ``row``, ``vec_id`` and ``embedding``; equal ``row`` is the same row.
    """
    size = vectors.agg(
        F.count("*").alias("rows"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("longest")
    ).first()
    shards, blocks = size["rows"] // SHARD_ROWS + 1, queries.count() // BLOCK_ROWS + 1
    longest = float(np.sqrt(size["longest"] or 0)) * (1 + 1e-9)

    def dealt(side: DataFrame, mine: str, parts: int, other: str, others: int) -> DataFrame:
        rows = side.select(
            "row", "vec_id", "embedding",
            F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias(mine),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
        )
        return rows.toDF(*rows.columns)  # both sides may come from one table; this tells their columns apart

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list = [[], [], []]
        if asked.num_rows and held.num_rows:
            ids, rows = held["vec_id"].to_numpy(), held["row"].to_numpy()
            position = {r: k for k, r in enumerate(rows.tolist())}
            own = np.array([position.get(r, -1) for r in asked["row"].to_pylist()])
            found = PrefixForest(matrix(held["embedding"]), longest).search(matrix(asked["embedding"]), own, ids, count)
            out = [
                np.repeat(asked["row"].to_numpy(), [len(f[0]) for f in found]),
                np.concatenate([ids[f[0]] for f in found]),
                np.concatenate([f[1] for f in found]),
            ]
        return pa.table({"row": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    asked = dealt(queries, "block", blocks, "shard", shards).groupBy("block", "shard")
    held = dealt(vectors, "shard", shards, "block", blocks).groupBy("block", "shard")
    found = asked.cogroup(held).applyInArrow(answer, "row long, vec_id long, score double")
    # A query has at most `count` rows from each shard here.
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")))
    names = queries.select(F.col("row").alias("of"), F.col("vec_id").alias("query_id"))
    return ranked.filter(F.col("rank") <= count).join(names, F.col("row") == F.col("of")).select("query_id", "rank", "vec_id", "score")


def searchable(vectors: DataFrame) -> DataFrame:
    """The vectors that take part, each with a ``row`` number of its own."""
    lengths = vectors.filter(usable()).groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    part = vectors.filter(usable() & (F.size("embedding") == (common["length"] if common else 0)) & F.col("vec_id").isNotNull())
    return saved(part.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "embedding"), "vectors")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    vectors = searchable(read_table(spark, base, "embeddings"))
    return nearest(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)
