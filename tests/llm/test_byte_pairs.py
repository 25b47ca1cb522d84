"""Ids equal those of the tokenizers library, and decoding them gives the text back."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgate.llm.byte_pairs import BytePairs, decoded, default_tokenizer, encoded_digests

#: Made up: special tokens, runs, white space of all kinds, letters newer than some tables of Unicode.
PARTS = ["a", "b", "e", " ", "  ", "\n", "é", "1", "'s", "'", "ing", "th", "<|endoftext|>", "<|end", "\0", "\x1c", "\x85", "漢", "ॐ", "ՠ", "ᲊ", "=", "==", "\t", "é", " ", "𝄞"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(default_tokenizer(), 200)


def test_ids_equal_those_of_the_library(library, pairs):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS[: 6 if k % 3 else None], k=rng.randrange(30))) for k in range(6000)]
    texts += ["a" * 20001, " " * 9000 + "x", "=" * 3001, "".join(rng.choices("abcdefgh", k=30000))]
    ids = [np.frombuffer(i, "<u4").tolist() for i in pairs.encode(texts)]
    assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [pairs.decode(np.array(i, "<u4").tobytes()) for i in ids] == texts


def test_words_that_come_again_are_encoded_once():
    pairs, rng, computed = BytePairs(default_tokenizer(), 50), random.Random(5), []
    ids = pairs._ids
    pairs._ids = lambda piece: computed.append(piece) or ids(piece)
    for _ in range(5):
        made_up = ["".join(rng.choices("bdfgk", k=9)) for _ in range(60)]
        assert len(list(pairs.encode([" ".join(["The", "river", *made_up])]))) == 1
    assert computed.count(b" river") == 1
    assert len(pairs._known) < 150


def test_two_tokens_are_compatible_when_their_text_encodes_to_them(library, pairs):
    rng = random.Random(4)
    size = library.get_vocab_size() - 1
    for _ in range(20000):
        left, right = rng.randrange(size), rng.randrange(size // 50)
        try:
            text = (pairs._texts[left] + pairs._texts[right]).decode()
        except UnicodeDecodeError:
            continue
        whole = [t.id for t in library.model.tokenize("".join(library.id_to_token(i) for i in (left, right)))]
        assert pairs.compatible(left, right) == (whole == [left, right]), text


def test_digests_of_odd_rows(spark, library):
    texts = [None, "", " ", "same", "same", "x\r\n y", "Ünï<|endoftext|> code"]
    rows = [(i if i else None, t, 1, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    got = {r["doc_id"]: r for r in encoded_digests(docs).collect()}
    assert len(got) == len(texts)
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert encoded_digests(docs.limit(0)).count() == 0


def test_ids_that_form_no_text(spark):
    broken = np.array([0, 127, 50256], "<u4").tobytes()
    rows = spark.createDataFrame([(broken,), (None,)], "ids binary").select(decoded("ids").alias("t"), F.col("ids").isNull().alias("none"))
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted([(Tokenizer.from_file(default_tokenizer()).decode([0, 127, 50256], skip_special_tokens=False), False), (None, True)], key=repr)
