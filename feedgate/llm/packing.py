"""Cost-balanced packing of tokenized documents into fixed-length sequences.

Attention over a document of n tokens costs a linear and a quadratic part.  Every
document is cut into full sequences and a rest; rests are placed in descending
order, each into the cheapest sequence that still has room, so that sequences
end up both full and equally expensive.  Rests are dealt at random into groups of
bounded size that are packed side by side.

Defined results: a null text is an empty document (its end token alone); repeated
rows are packed once per row; an empty table gives no pieces; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.storage import saved
from feedgate.llm.tokens import default_tokenizer, word_tokenizer
from feedgate.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
#: A rest may be cut at multiples of this many tokens, where its checksum is known.
GRAIN = 128
#: Rests packed together in one task's memory.
GROUP_ROWS = 8192
#: Sequences opened for each that the tokens would fill without a gap.
SLACK = 1.01
#: Cost of a document of n tokens: n + QUADRATIC * n * n.
QUADRATIC = 1 / 4096

PIECES = "doc_id long, start long, length long, doc_tokens long, crcs array<long>, deal long"
PACKED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids as full pieces and a rest, with checksums every ``GRAIN`` tokens.

    ``deal`` numbers the pieces over all tasks; it spreads repeated documents over groups.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokenizer(tokenizer), END_ID.to_bytes(4, "little")
        deal = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = []
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, capacity):
                        stop = min(n, start + capacity)
                        step = capacity if stop - start == capacity else GRAIN
                        crcs = [zlib.crc32(ids[4 * k : 4 * min(stop, k + step)]) for k in range(start, stop, step)]
                        rows.append((doc_id, start, stop - start, n, crcs, deal))
                        deal += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.int64()])],
                    ["doc_id", "start", "length", "doc_tokens", "crcs", "deal"],
                )
        encoder.release()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def joined_crc32(crcs: list[int], length: int) -> int:
    """CRC-32 of ``length`` ids whose parts of ``GRAIN`` ids (the last may be shorter) have ``crcs``."""
    total = 0
    for k, crc in enumerate(crcs):
        zeros = bytes(4 * min(GRAIN, length - k * GRAIN))
        total = crc ^ zlib.crc32(zeros, total) ^ zlib.crc32(zeros)
    return total


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places rests of the given lengths: (rest, start in it, length, sequence, offset) per piece.

    A rest that fits nowhere fills the emptiest sequence up to a multiple of
    ``GRAIN`` and goes on with what is left of it.
    """
    count = max(1, int(np.ceil(lengths.sum() * SLACK / capacity)))
    room, cost = np.full(count, capacity), np.zeros(count)
    placed = []
    for rest in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[rest])
        while left:
            into = int(np.argmin(np.where(room >= left, cost, np.inf)))
            length = left
            if room[into] < left:
                into = int(np.argmax(room))
                length = int(room[into]) // GRAIN * GRAIN
                if not length:
                    room, cost = np.append(room, capacity), np.append(cost, 0.0)
                    continue
            placed.append((rest, start, length, into, capacity - int(room[into])))
            room[into] -= length
            cost[into] += length + QUADRATIC * length * length
            start, left = start + length, left - length
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assigns the pieces of :func:`token_pieces` to sequences of at most ``capacity`` tokens."""
    rests = pieces.filter(F.col("length") < capacity)
    groups = rests.count() // GROUP_ROWS + 1
    full = pieces.filter(F.col("length") == capacity).select(
        "doc_id", "start", "length", F.col("crcs")[0].alias("ids_crc32"), "doc_tokens",
        # Negative ids: these sequences hold one piece each and belong to no group.
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("deal", "ascending")])
        placed = np.array(place(rows["length"].to_numpy(), capacity), dtype=np.int64).reshape(-1, 5)
        rest, start, length, sequence, offset = placed.T
        crcs = rows["crcs"].to_pylist()
        checksums = [
            joined_crc32(crcs[r][s // GRAIN : -(-(s + n) // GRAIN)], n)
            for r, s, n in zip(rest.tolist(), start.tolist(), length.tolist())
        ]
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(rest),
                "start": rows["start"].to_numpy()[rest] + start,
                "length": length,
                "ids_crc32": pa.array(checksums, pa.int64()),
                "doc_tokens": rows["doc_tokens"].take(rest),
                "sequence_id": (key[0].as_py() << 32) + sequence,
                "offset": offset,
            }
        )

    packed = rests.groupBy(F.pmod(F.hash("deal"), F.lit(groups)).alias("group")).applyInArrow(pack_group, PACKED)
    return full.unionByName(packed)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Packs all documents; one row per piece with its place in a sequence and its ids' CRC-32."""
    pieces = saved(token_pieces(docs, tokenizer or default_tokenizer(), capacity), "token-pieces")
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents of a folder of tables, packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base, "documents"))
