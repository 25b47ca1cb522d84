"""Near-duplicate embeddings by product quantisation.

Unit vectors are dealt to inverted lists by their nearest coarse centre; what is left
of them is coded by the nearest of a codebook's entries in each subspace.  A vector
looks for its copies in every list that can hold one: copies within distance d of it
lie beyond the plane between two lists' centres only if the vector is within d of that
plane.  In a list, distances to the codes come from one table lookup per subspace, and
a coded vector stays a candidate as long as its own coding error allows it to be a
copy.  Both tests are bounds, not estimates, so no link is lost; candidates are
confirmed by their exact cosine.

Equal vectors of a label are searched once.  Large lists and the vectors that visit
them are cut into blocks, and a block sends on only counts and one link per vector.

Defined results: a vector that is null, zero or holds null or non-finite components,
that has no label, or whose length is not the table's most common one, links with
nothing; repeated rows are vectors of their own; rows without ``vec_id`` link with
nothing; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.components import components
from feedgate.llm.storage import saved
from feedgate.llm.vectors import kmeans, matrix, nearest_centre, sampled, usable
from feedgate.sources.tables import read_table

SIMILARITY = 0.98
#: Vectors that the centres and codebooks are fitted on.
SAMPLE = 20_000
#: Vectors per coarse list, about, and the most lists.
LIST_ROWS, MAX_LISTS = 4096, 1024
SUBSPACES, CODES = 8, 256
#: Most vectors of a side that one task compares at a time.
BLOCK_ROWS = 4096


class Quantiser:
    """Coarse centres and the codebooks of their residuals."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = kmeans(sample, lists)
        left = sample - self.centres[nearest_centre(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [kmeans(left[:, part], CODES) for part in self.parts]

    def probes(self, units: np.ndarray, reach: float) -> np.ndarray:
        """True where a list may hold a vector within ``reach``; a row per vector."""
        squares = np.einsum("ij,ij->i", self.centres, self.centres) - 2 * units @ self.centres.T
        home = squares.argmin(axis=1)
        apart = np.linalg.norm(self.centres[:, None] - self.centres[None], axis=2)[home]
        beyond = squares - squares.min(axis=1, keepdims=True)
        return beyond <= 2 * apart * reach + 1e-9

    def codes(self, units: np.ndarray, home: int) -> tuple[np.ndarray, np.ndarray]:
        """The codes of a list's vectors, a column per subspace, and each one's coding error."""
        left = units - self.centres[home]
        codes = np.stack([nearest_centre(left[:, p], b) for p, b in zip(self.parts, self.books)], axis=1)
        coded = np.concatenate([b[codes[:, k]] for k, b in enumerate(self.books)], axis=1)
        return codes, np.linalg.norm(left - coded, axis=1)

    def candidates(self, units: np.ndarray, home: int, codes: np.ndarray, errors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (visitor, coded vector) that the table-lookup distances leave possible."""
        left, squares = units - self.centres[home], np.zeros((len(units), len(codes)), np.float32)
        for k, (part, book) in enumerate(zip(self.parts, self.books)):
            table = np.einsum("ij,ij->i", book, book) - 2 * left[:, part] @ book.T
            squares += table.astype(np.float32)[:, codes[:, k]]
        limit = (reach + errors) ** 2 + 1e-4
        return np.nonzero(squares + np.einsum("ij,ij->i", left, left)[:, None].astype(np.float32) <= limit)


def least_labels(a: np.ndarray, b: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spreads the least name along links (a, b) between two sides named ``first`` and ``second``."""
    first, second = first.copy(), second.copy()
    while True:
        before = first.sum(), second.sum()
        np.minimum.at(first, a, second[b])
        np.minimum.at(second, b, first[a])
        if (first.sum(), second.sum()) == before:
            return first, second


def vector_links(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (node, links, root): partial link counts and one link per vector and block.

    ``vectors`` has distinct vectors: ``node``, ``label``, ``embedding`` and ``copies``.
    """
    rows = vectors.count()
    sample = sampled(vectors, SAMPLE)
    if len(sample) < 2:  # a table too small for its sample is fitted whole
        sample = sampled(vectors, 1_000_000 if rows < SAMPLE else SAMPLE)
    quantiser = vectors.sparkSession.sparkContext.broadcast(Quantiser(sample, min(MAX_LISTS, -(-rows // LIST_ROWS))))
    reach = float(np.sqrt(2 - 2 * similarity))

    @F.arrow_udf("array<int>")
    def probed(embeddings: pa.Array) -> pa.Array:
        """The vector's own list, then every list to look in."""
        found = matrix(embeddings)
        units = found / np.linalg.norm(found, axis=1, keepdims=True)
        home, probes = nearest_centre(units, quantiser.value.centres), quantiser.value.probes(units, reach)
        return pa.array([[h, *np.flatnonzero(p).tolist()] for h, p in zip(home.tolist(), probes)], pa.list_(pa.int32()))

    placed = saved(vectors.withColumn("lists", probed("embedding")), "placed-vectors")
    held = placed.withColumn("list", F.col("lists")[0]).drop("lists")
    visits = placed.withColumn("list", F.explode(F.slice("lists", F.lit(2), F.size("lists")))).drop("lists")
    # Blocks per list: those of its own vectors and those of its visitors.
    blocks = (F.floor(F.count("*") / BLOCK_ROWS) + 1).cast("int")
    own = held.groupBy("label", "list").agg(blocks.alias("own"))
    sizes = visits.groupBy("label", "list").agg(blocks.alias("visiting")).join(own, ["label", "list"])
    key = ["label", "list", "own_block", "visiting_block"]

    def dealt(side: DataFrame, mine: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(mine)).cast("int").alias(f"{mine}_block")
        rows = side.join(sizes, ["label", "list"]).select(
            "node", "label", "list", "embedding", "copies", block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        )
        return rows.toDF(*rows.columns)  # both sides come from one table; this tells their columns apart

    def compare(keys: tuple, visitors: pa.Table, own: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if visitors.num_rows and own.num_rows:
            (left, right), home = [matrix(t["embedding"]) for t in (visitors, own)], keys[1].as_py()
            left, right = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
            nodes, others = visitors["node"].to_numpy(), own["node"].to_numpy()
            codes, errors = quantiser.value.codes(right, home)
            pairs = []
            for at in range(0, len(left), 256):
                a, b = quantiser.value.candidates(left[at : at + 256], home, codes, errors, reach)
                for k in range(0, len(a), 100_000):
                    some, more = a[k : k + 100_000] + at, b[k : k + 100_000]
                    alike = (np.einsum("ij,ij->i", left[some], right[more]) >= similarity) & (nodes[some] != others[more])
                    pairs.append((some[alike], more[alike]))
            a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
            roots, other_roots = least_labels(a, b, nodes, others)
            links = np.bincount(a, own["copies"].to_numpy()[b], len(nodes)).astype(np.int64)
            found = [
                np.concatenate(x)
                for x in ((nodes[links > 0], others[other_roots != others]), (links[links > 0], np.zeros((other_roots != others).sum(), np.int64)), (roots[links > 0], other_roots[other_roots != others]))
            ]
        return pa.table(dict(zip(["node", "links", "root"], found)))

    visitors, owned = dealt(visits, "visiting", "own"), dealt(held, "own", "visiting")
    return visitors.groupBy(*key).cogroup(owned.groupBy(*key)).applyInArrow(compare, "node long, links long, root long")


def embedding_duplicates(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id) per vector; vectors of a label link by their cosine."""
    lengths = vectors.filter(usable()).groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    found = usable() & (F.size("embedding") == (common["length"] if common else 0)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.when(found, F.col("embedding")).alias("embedding"))
    distinct = saved(
        vectors.filter("embedding IS NOT NULL")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    named = distinct.select("label", "embedding", "first", (F.col("copies") - 1).alias("links"), F.col("first").alias("component_id"))
    if common:
        links = saved(vector_links(distinct, similarity), "vector-links")
        counts = links.groupBy("node").agg(F.sum("links").alias("more"))
        linked = distinct.join(components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node")
        least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
        linked = linked.join(least, "component").select("node", "component_id")
        named = distinct.join(counts, "node", "left").join(linked, "node", "left").select(
            "label", "embedding", (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("links"), F.coalesce("component_id", "first").alias("component_id")
        )
    return vectors.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All vectors with their links to near copies of the same label, and each group's first."""
    found = embedding_duplicates(read_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
