"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of about equal text.  A source of weight w releases
its block j at slot ``floor(j / w)`` and must place it by ``ceil((j + 1) / w)``; the
released block with the earliest deadline takes each slot.  At every slot a source
is then less than one block away from its weight's share.

Weights are rounded to shares of a period of ``period`` slots.  After a whole period
every source is exactly on its share, so the schedule repeats: one period is
simulated, and every block finds its slots from it without looking at the others.

The mix ends when every source has been used once in full; sources that ended
before start over, so no document is lost and the weights hold to the end.

Defined results: documents without a source are a source of their own; null texts
count as empty; repeated rows are scheduled once per row; an empty table gives no
rows; the input's other columns are kept, but for any named slot, epoch or block.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.sources.tables import read_table

BLOCK_CHARS = 262_144
PERIOD = 10_000
#: Target weight of a source: its share of the text to this power, so that small ones are raised.
EXPONENT = 0.9
#: The sources' weights and one period are held on Spark's driver.
MAX_SOURCES = 5_000

_PLAN = "_mixing_plan"


def period_shares(weights: list[float], period: int = PERIOD) -> list[int]:
    """Slots of a period for each weight: at least one each, ``period`` together."""
    total = sum(weights)
    exact = [w / total * (period - len(weights)) for w in weights]
    shares = [1 + math.floor(x) for x in exact]
    by_rest = sorted(range(len(weights)), key=lambda i: (shares[i] - exact[i], i))
    for i in by_rest[: period - sum(shares)]:
        shares[i] += 1
    return shares


def pfair_period(shares: list[int]) -> list[int]:
    """The source of each slot of one period, by earliest deadline among released blocks."""
    period = sum(shares)
    waiting = [(0, i, 0) for i in range(len(shares))]  # (release, source, block)
    released: list[tuple[int, int, int]] = []  # (deadline, source, block)
    order = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(block + 1) * period // shares[source]), source, block))
        _, source, block = heapq.heappop(released)
        order.append(source)
        if block + 1 < shares[source]:
            heapq.heappush(waiting, ((block + 1) * period // shares[source], source, block + 1))
    return order


def schedule(docs: DataFrame, weights: dict[str | None, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents with their ``slot``, ``epoch`` and ``block``, one row per use.

    Order by ``slot`` to read the mix.  ``weights`` gives every source its target;
    without it a source weighs its share of the text to the power ``EXPONENT``.
    """
    sizes = (
        docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    sizes.sort(key=lambda r: (r["source"] is not None, r["source"] or ""))
    blocks = [-(-r["chars"] // block_chars) for r in sizes]
    targets = [weights[r["source"]] if weights else r["chars"] ** EXPONENT for r in sizes]
    shares = period_shares(targets, max(PERIOD, 2 * len(sizes))) if sizes else []
    slots: list[list[int]] = [[] for _ in sizes]
    for slot, source in enumerate(pfair_period(shares)):
        slots[source].append(slot)
    period = sum(shares)

    def slot_of(source: int, use: int) -> int:
        return use // shares[source] * period + slots[source][use % shares[source]]

    end = max((slot_of(i, n - 1) + 1 for i, n in enumerate(blocks)), default=0)
    uses = [end // period * shares[i] + sum(s < end % period for s in slots[i]) for i in range(len(sizes))]
    # One struct column, so that no name meets one of the documents' own.
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], n, u, s) for r, n, u, s in zip(sizes, blocks, uses, slots)],
        "source string, blocks long, uses long, slots array<long>",
    ).select(F.struct("*").alias(_PLAN))
    blocks_, uses_, slots_ = (F.col(f"{_PLAN}.{name}") for name in ("blocks", "uses", "slots"))
    use = F.col("epoch") * blocks_ + F.col("block")
    return (
        docs.join(F.broadcast(plan), docs["source"].eqNullSafe(plan[_PLAN]["source"]))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), blocks_))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor((uses_ - 1 - F.col("block")) / blocks_))))
        .withColumn("slot", F.floor(use / F.size(slots_)) * period + F.get(slots_, (use % F.size(slots_)).cast("int")))
        .drop(_PLAN)
    )


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The training order of all documents: where each is used, without its text."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return schedule(docs).select("doc_id", "source", "slot", "epoch", "block")
