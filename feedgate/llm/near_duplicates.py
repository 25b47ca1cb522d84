"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Documents with the same shingle set count as one.  A set is posted under each pair of
a signature coordinate and its value, and two sets that are alike collide in most
coordinates.  Only a set's rarest collisions are posted (a prefix in order of
frequency): two sets with ``MATCHES`` common coordinates must meet there, and the
long lists of frequent shingles are skipped.  Where two sets meet, their signatures
tell how often they collide in all, and pairs above the threshold are confirmed on
the full sets.

A large group of near copies is not listed pair by pair.  First each list's sets meet
only its most central one, which joins nearly all of such a group.  Then only sets
that are still in different components meet, so no link between components is lost:
in a large group of candidates, those left apart are counted against all members of a
block at once; everywhere else, sets that share a list meet pair by pair.

Two sets of similarity 0.8 collide in fewer than ``MATCHES`` of ``COORDINATES``
coordinates about once in a million times.

Defined results: a null or empty text, or a row without ``doc_id``, links with
nothing; a repeated row is a copy of the first; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.components import components
from feedgate.llm.shingles import shingle_sets
from feedgate.llm.storage import saved
from feedgate.sources.tables import read_table

COORDINATES = 32
MATCHES = 14
#: Members from which on a group of candidates is large.
LARGE = 32
#: Sets of either side that one task counts against each other.
BLOCK_SETS = 512
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 80

_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least hash of each set under ``COORDINATES`` hash functions; a row per set, none empty."""
    whole = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = [np.minimum.reduceat(whole * m, starts) >> np.uint64(32) for m in _MULTIPLIERS]
    return np.stack(least, axis=1).astype(np.uint32).view(np.int32)


def set_id(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Every document's number of shingles, the id of its set and the set's signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = shingle_sets(batch["text"].to_pylist(), words)
                full = [s for s in sets if len(s)]
                found = iter(signatures(full).tolist() if full else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(set_id, sets), pa.binary()),
                        pa.array([next(found) if len(s) else None for s in sets], pa.list_(pa.int32())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature"],
                )

    schema = "doc_id long, n_shingles long, set_id binary, signature array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def posting_lists(sets: DataFrame) -> DataFrame:
    """Each set under its rarest collisions, with its signature and size.

    ``posted`` has a bit for each coordinate under which the set is posted, the first
    one highest; ``weight``, the frequency of its collisions, is highest amid a group of copies.
    """
    posts = sets.select("set_id", F.posexplode("signature").alias("at", "value"))
    shared = posts.groupBy("at", "value").agg(F.count("*").alias("often")).filter("often > 1")
    rarest = F.sort_array(F.collect_list(F.struct("often", "at", "value")))
    # Coordinates that nothing else shares come first in the order of frequency and need no list.
    chosen = (
        posts.join(shared, ["at", "value"])
        .groupBy("set_id")
        .agg(rarest.alias("rarest"), F.sum("often").alias("weight"))
        .withColumn("rarest", F.slice("rarest", F.lit(1), F.greatest(F.lit(0), F.size("rarest") - MATCHES + 1)))
        .withColumn("posted", F.aggregate("rarest", F.lit(0).cast("long"), lambda bits, r: bits + F.pow(F.lit(2), COORDINATES - 1 - r["at"]).cast("long")))
    )
    return chosen.join(sets, "set_id").select("set_id", "weight", "posted", F.explode("rarest").alias("post"), "signature", "n_shingles").select(
        "post.at", "post.value", "set_id", "weight", "posted", "signature", "n_shingles"
    )


def _collisions(left: str, right: str) -> F.Column:
    """A bit for each coordinate in which two sets agree, the first one highest."""
    same = F.zip_with(f"{left}.signature", f"{right}.signature", lambda a, b: F.when(a == b, 1).otherwise(0))
    return F.aggregate(same, F.lit(0).cast("long"), lambda bits, bit: bits * 2 + bit)


def central_pairs(lists: DataFrame) -> DataFrame:
    """Candidate pairs (set_id, centre) of each list's most central set with its others, and the centre's weight."""
    row = F.struct("set_id", "weight", "signature")
    centres = lists.groupBy("at", "value").agg(F.max_by(row, F.struct("weight", "set_id")).alias("row")).select("at", "value", "row.*")
    alike = F.bit_count(_collisions("l", "c")) >= MATCHES
    met = lists.alias("l").join(
        centres.alias("c"), (F.col("l.at") == F.col("c.at")) & (F.col("l.value") == F.col("c.value")) & (F.col("l.set_id") != F.col("c.set_id")) & alike
    )
    return met.select("l.set_id", F.col("c.set_id").alias("centre"), "c.weight").distinct()


def grouped(sets: DataFrame, met: DataFrame, linked: DataFrame) -> DataFrame:
    """Each set with its ``component`` of confirmed links and, if it is large, its ``group``.

    A group is named by its centre: of the centres that a set is a candidate copy of, the
    most central one.
    """
    centres = met.select(F.col("centre").alias("set_id"), "centre", "weight").distinct()
    groups = met.union(centres).groupBy("set_id").agg(F.max_by("centre", F.struct("weight", "centre")).alias("group"))
    large = groups.groupBy("group").agg(F.count("*").alias("members")).filter(F.col("members") >= LARGE).select("group")
    found = sets.select("set_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    found = found.join(groups.join(large, "group"), "set_id", "left")
    return found.withColumn("component", F.coalesce("component", "set_id"))


def remaining_pairs(lists: DataFrame, named: DataFrame) -> DataFrame:
    """Candidate pairs of sets that share a list but neither a component nor a large group.

    The sets of a list's most frequent group or component are its hosts.  Only the
    other sets, its visitors, look through the list, so hosts never meet each other
    however many they are.  Sizes that rule out a link are compared before signatures.
    A pair is made in the first of its lists alone.
    """
    # A group's name is doubled, so that it differs from every component's.
    family = F.coalesce(F.concat("group", "group"), "component")
    rows = lists.join(named, "set_id").withColumn("family", family)
    sizes = rows.groupBy("at", "value", "family").agg(F.count("*").alias("size"))
    hosts = sizes.groupBy("at", "value").agg(F.max_by("family", F.struct("size", "family")).alias("host"), F.count("*").alias("families"))
    rows = saved(rows.join(hosts.filter("families > 1").drop("families"), ["at", "value"]), "open-lists")
    both = _collisions("l", "r")
    first = both.bitwiseAND(F.col("l.posted")).bitwiseAND(F.col("r.posted")) < F.pow(F.lit(2), COORDINATES - F.col("l.at"))
    met = rows.filter("family <> host").alias("l").join(
        rows.alias("r"),
        (F.col("l.at") == F.col("r.at"))
        & (F.col("l.value") == F.col("r.value"))
        & (F.col("l.family") != F.col("r.family"))
        & ((F.col("r.family") == F.col("r.host")) | (F.col("l.set_id") < F.col("r.set_id")))
        & (F.col("l.component") != F.col("r.component"))
        & (100 * F.least("l.n_shingles", "r.n_shingles") >= SIMILARITY * F.greatest("l.n_shingles", "r.n_shingles"))
        & (F.bit_count(both) >= MATCHES)
        & first,
    )
    return met.select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b"))


def full_sets(ids: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """The shingles of the sets in ``ids``; only their documents are read again."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                found = [s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), words)]
                yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(found, pa.binary())], ["set_id", "shingles"])

    wanted = sets.join(ids, "set_id").select("set_id", "doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("set_id", "text")
    return texts.mapInArrow(full, "set_id binary, shingles binary")


def confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            a, b = (a, b) if len(a) < len(b) else (b, a)
            common = int((b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a).sum())
            out.append(100 * common >= SIMILARITY * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    # Written once: both sides of the pairs read it, and making it moves whole texts.
    found = saved(full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), docs, sets, words), "pair-sets")
    left, right = (found.select(F.col("set_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").filter(alike("of_a", "of_b")).select("a", "b")


def links_in_groups(named: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """Links between components within each large group of candidates.

    Sets outside the group's largest component visit all its members, cut into blocks; a
    task counts the shingles that each visitor has in common with every member of a
    block, and names one link to each component.
    """
    members = saved(named.filter("group IS NOT NULL").select("set_id", "component", F.col("group").alias("host")), "groups")
    main = members.groupBy("host", "component").agg(F.count("*").alias("size")).groupBy("host").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    visits = members.join(main, "host").filter("component <> main").drop("main")
    members = members.join(visits.select("host").distinct(), "host")
    blocks = (F.floor(F.count("*") / BLOCK_SETS) + 1).cast("int")
    sizes = visits.groupBy("host").agg(blocks.alias("visiting")).join(members.groupBy("host").agg(blocks.alias("own")), "host")
    shingles = saved(full_sets(members.select("set_id"), docs, sets, words), "full-sets")
    key = ["host", "own_block", "visiting_block"]

    def dealt(side: DataFrame, mine: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("set_id"), F.col(mine)).cast("int").alias(f"{mine}_block")
        spread = side.join(sizes, "host").select("set_id", "component", "host", block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"))
        spread = spread.join(shingles, "set_id")
        return spread.toDF(*spread.columns)  # both sides come from one table; this tells their columns apart

    def compare(visitors: pa.Table, own: pa.Table) -> pa.Table:
        found: list = [[], []]
        if visitors.num_rows and own.num_rows:
            held = [np.frombuffer(b, np.uint64) for b in own["shingles"].to_pylist()]
            sizes = np.array([len(h) for h in held])
            whole, owner = np.concatenate(held), np.repeat(np.arange(len(held)), sizes)
            order = whole.argsort(kind="stable")
            whole, owner = whole[order], owner[order]
            names, of = own["set_id"].to_pylist(), own["component"].to_pylist()
            for name, component, blob in zip(*(visitors[c].to_pylist() for c in ("set_id", "component", "shingles"))):
                asked = np.frombuffer(blob, np.uint64)
                low, high = np.searchsorted(whole, asked), np.searchsorted(whole, asked, "right")
                counts = high - low
                at = np.repeat(low - np.concatenate([[0], counts.cumsum()[:-1]]), counts) + np.arange(counts.sum())
                common = np.bincount(owner[at], minlength=len(held))
                alike = np.flatnonzero(100 * common >= SIMILARITY * (len(asked) + sizes - common))
                others = {of[k]: names[k] for k in alike.tolist() if of[k] != component}
                found[0] += [name] * len(others)
                found[1] += others.values()
        return pa.table({"a": pa.array(found[0], pa.binary()), "b": pa.array(found[1], pa.binary())})

    visitors, owned = dealt(visits, "visiting", "own"), dealt(members, "own", "visiting")
    return visitors.groupBy(*key).cogroup(owned.groupBy(*key)).applyInArrow(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document; linked documents share a component.

    Documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least 0.8; a component is named by its least ``doc_id``.
    """
    found = saved(sketches(docs, words), "sketches")
    sets = saved(
        found.filter("set_id IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature"), F.any_value("n_shingles").alias("n_shingles")),
        "shingle-sets",
    )
    lists = saved(posting_lists(sets), "posting-lists")
    met = saved(central_pairs(lists), "central-pairs")
    pairs = met.select(F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b")).distinct()
    links = saved(confirmed(pairs, docs, sets, words), "links")
    apart = saved(grouped(sets, met, components(links)), "grouped-sets")
    more = confirmed(saved(remaining_pairs(lists, apart), "pairs"), docs, sets, words)
    known = apart.select(F.col("set_id").alias("a"), F.col("component").alias("b"))
    linked = saved(components(known.union(links_in_groups(apart, docs, sets, words)).union(more)), "components")
    named = sets.join(linked.withColumnRenamed("node", "set_id"), "set_id")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = sets.select("set_id", F.col("doc_id").alias("first")).join(
        named.join(least, "component").select("set_id", "component_id"), "set_id", "left"
    ).select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    rows = found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_id")).alias("set_id"))
    return rows.join(of_set, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with the group of near copies that each belongs to, by two-word shingles."""
    found = near_duplicates(read_table(spark, base, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
