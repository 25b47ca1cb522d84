"""Packed pieces: each id once, no overlap, little padding, checksums of the real ids."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedgate.llm.packing import CAPACITY, pack_documents, place
from feedgate.llm.tokens import WordTokenizer, default_tokenizer

SCHEMA = "length string, doc_id long, text string, start long"
ODD = ["", None, " ", "a", "caf́e \x1c x\x1fy", "it's <|endoftext|> don't", "\x01 a\x01b", "ΑΣ ́x   𝄞", "x" * 5000, "J\u030c I\u0307 \u212a\u00c5 ÅÉ ñ\u00a0b\u2003c 12½Ⅷ \x7f\x00 ẞ don't..'s 漢字 हिन्दी <| |>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_word_by_word_ids_equal_those_of_the_whole_text(tokenizer):
    texts = [*ODD, "The quick brown fox, 12.5% — jumps! " * 20]
    for limit in (0, 10**9):
        words = WordTokenizer(default_tokenizer(), limit)
        for _ in range(2):
            got = [np.frombuffer(b, "<u4").tolist() for b in words.encode(texts)]
            assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_every_id_lies_in_exactly_one_piece(spark, tokenizer):
    rng = np.random.default_rng(1)
    texts = ODD + [" ".join(f"w{n}" for n in range(rng.integers(0, 1500))) for _ in range(60)]
    rows = [(None, i, t, 9) for i, t in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= CAPACITY


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(None, 2**60 + 1, "same text", 1)] * 3 + [(None, None, "x", 1)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["doc_id"] or 0 for r in got) == [0] + [2**60 + 1] * 3
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_placing_pads_little_and_balances_cost():
    lengths = np.random.default_rng(0).integers(1, CAPACITY, 4000)
    placed = place(lengths)
    sequences = {into for *_, into, _ in placed}
    assert sum(p[2] for p in placed) == lengths.sum()
    assert lengths.sum() / (len(sequences) * CAPACITY) > 0.97
