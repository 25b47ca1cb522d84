"""Token ids of a corpus as binary shards in training order.

Documents are tokenized, ended by an end token and cut into sequences of one fixed
length.  A keyed Feistel permutation gives every sequence its global slot in the
training order: it is a bijection, so no shuffle table is needed, and the order can
be recomputed from the key.  Slots that fall outside the corpus are permuted again
until they fall inside (cycle-walking).

A shard holds a fixed range of slots, in order, each as ``length`` little-endian
unsigned 16-bit ids and one line feed.  Slot s is therefore record
``s % SHARD_ROWS`` of file ``s // SHARD_ROWS``: a trainer reads on from any step by
seeking.  Spark's own text writer commits the files, so a lost executor leaves no
half-written shard.

Defined results: a null or empty text is its end token alone; repeated rows are
written once per row; an empty table writes no record; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.llm.storage import saved
from feedgate.llm.tokens import default_tokenizer, word_tokenizer
from feedgate.operators.joins import join_to_listing
from feedgate.session import fresh_dir
from feedgate.sources.tables import read_table

LENGTH = 2048
END_ID = 49407
#: Fills the last sequence of each input split; no token has this id.
PAD_ID = 65535
SHARD_ROWS = 4096
KEY = "training-order"
ROUNDS = 6


def token_sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Sequences of ``length`` ids (deflated, 16 bits each), numbered within their input split."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split, row, held, end = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0, b"", END_ID.to_bytes(4, "little")

        def packed(ids: bytes, first: int) -> pa.RecordBatch:
            short = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
            blobs = [zlib.compress(short[k : k + 2 * length], 1) for k in range(0, len(short), 2 * length)]
            return pa.RecordBatch.from_arrays(
                [pa.array([split] * len(blobs), pa.int64()), pa.array(range(first, first + len(blobs)), pa.int64()), pa.array(blobs, pa.binary())],
                ["split", "row", "ids"],
            )

        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                held += b"".join(ids + end for ids in encoder.encode(whole["text"].slice(at, 1000).to_pylist()))
                full = len(held) // (4 * length)
                if full:
                    yield packed(held[: 4 * length * full], row)
                    held, row = held[4 * length * full :], row + full
        if held:
            yield packed(held + PAD_ID.to_bytes(4, "little") * (length - len(held) // 4), row)

    return docs.select("text").mapInArrow(cut, "split long, row long, ids binary")


def permuted(index: np.ndarray, count: int, key: str = KEY) -> np.ndarray:
    """A keyed bijection of 0..count-1: a balanced Feistel network with cycle-walking."""
    half = max(1, -(-max(count - 1, 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    keys = [np.uint64(int.from_bytes(hashlib.sha256(f"{key}:{r}".encode()).digest()[:8], "little")) for r in range(ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << np.uint64(half)) | right

    slots = once(index.astype(np.uint64))
    while (outside := slots >= count).any():
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def with_slots(sequences: DataFrame, key: str = KEY) -> DataFrame:
    """Numbers the sequences over all splits and adds each one's ``slot``."""
    count = sequences.count()
    # One row per input split, however large the corpus.
    splits = sequences.groupBy("split").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("split")) - F.col("rows")

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), count, key))

    # The small table goes to the ids, which are then shuffled only into their shards.
    return join_to_listing(sequences, splits.select("split", before.alias("before")), "split").select(
        slot(F.col("before") + F.col("row")).alias("slot"), "ids"
    )


def write_shards(sequences: DataFrame, path: str, key: str = KEY, shard_rows: int = SHARD_ROWS) -> None:
    """Writes the sequences in their permuted order; file k of the folder holds shard k."""
    shards = max(1, -(-sequences.count() // shard_rows))

    def inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([zlib.decompress(b) for b in batch["ids"].to_pylist()], pa.binary())], ["ids"])

    (
        with_slots(sequences, key)
        .repartitionById(shards, F.floor(F.col("slot") / shard_rows).cast("int"))
        .sortWithinPartitions("slot")
        .select("ids")
        .mapInArrow(inflate, "ids binary")
        .select(F.col("ids").cast("string").alias("value"))
        .write.option("compression", "none")
        .text(path)
    )


def read_shards(spark: SparkSession, path: str, length: int = LENGTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Every record of the shards: its slot, its ids' CRC-32 and how many are not padding."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = np.dtype([("ids", "<u2", length), ("end", "u1")])
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                shard = int(name.rsplit("/part-", 1)[1][:5])
                ids = np.frombuffer(content.as_buffer(), record)["ids"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "slot": shard * shard_rows + np.arange(len(ids)),
                        "shard": np.full(len(ids), shard),
                        "tokens": (ids != PAD_ID).sum(axis=1),
                        "ids_crc32": np.array([zlib.crc32(row.tobytes()) for row in ids], dtype=np.int64),
                    }
                )

    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content")
    return files.mapInArrow(records, "slot long, shard long, tokens long, ids_crc32 long")


def training_shards(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents as shards under the work folder and lists their records."""
    sequences = saved(token_sequences(read_table(spark, base, "documents"), default_tokenizer()), "token-sequences")
    path = fresh_dir(spark, "training-shards")
    write_shards(sequences, path)
    return read_shards(spark, path)
