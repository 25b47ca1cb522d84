"""Shards hold every token once, in the order of a permutation that needs no table."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedgate.llm.shards import END_ID, PAD_ID, permuted, read_shards, token_sequences, write_shards
from feedgate.llm.tokens import default_tokenizer
from feedgate.session import fresh_dir

SCHEMA = "slot long, text string, ids string, split long"


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 65_537])
def test_slots_are_a_permutation(count):
    slots = permuted(np.arange(count), count)
    assert sorted(slots.tolist()) == list(range(count))
    if count >= 1000:
        assert (slots != permuted(np.arange(count), count, "other")).mean() > 0.9
        assert abs(np.corrcoef(np.arange(count), slots)[0, 1]) < 0.1


def test_records_can_be_read_by_seeking_and_hold_every_token(spark):
    texts = [None, "", "one\ntwo", "<|startoftext|> a <|startoftext|>", *(f"text {i} " * (i % 40) for i in range(200))]
    docs = spark.createDataFrame([(1, t, "x", 0) for t in texts], SCHEMA).coalesce(2)
    path = fresh_dir(spark, "shards-test")
    write_shards(token_sequences(docs, default_tokenizer(), 64), path, shard_rows=10)
    read = sorted(read_shards(spark, path, 64, 10).collect(), key=lambda r: r["slot"])
    assert [r["slot"] for r in read] == list(range(len(read)))
    # Plain file access, as a trainer would read: a fixed stride per record.
    record = np.dtype([("ids", "<u2", 64), ("end", "u1")])
    files = spark.read.format("binaryFile").load(path).filter("length > 0").orderBy("path").collect()
    ids = np.concatenate([np.frombuffer(f["content"], record)["ids"] for f in files])
    assert [zlib.crc32(row.tobytes()) for row in ids] == [r["ids_crc32"] for r in read]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = [i for t in texts for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, END_ID]]
    assert sorted(ids[ids != PAD_ID].tolist()) == sorted(want)
    assert sum(r["tokens"] for r in read) == len(want)


def test_empty_table(spark):
    path = fresh_dir(spark, "shards-test")
    write_shards(token_sequences(spark.createDataFrame([], SCHEMA), default_tokenizer()), path)
    assert read_shards(spark, path).count() == 0
