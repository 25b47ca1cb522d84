"""Groups of near copies against a comparison of all pairs of plain shingle sets."""

import random

import pytest

from feedgate.llm.components import components
from feedgate.llm.near_duplicates import confirmed, near_duplicates
from feedgate.llm.shingles import shingle_sets


def plain_set(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[k : k + words]) for k in range(len(found) - words + 1)} if len(found) >= words else {tuple(found)} - {()}


def least_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def copies(words):
    """Made-up texts: a large group of near copies, chains of edits, shared passages and odd rows."""
    rng = random.Random(words)
    word = lambda: f"w{rng.randrange(3000)}"
    base, passage, texts = [word() for _ in range(150)], [word() for _ in range(60)], []
    for n in range(150):
        copy = list(base)
        for _ in range(rng.randrange(0, 14)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    for _ in range(20):
        chain = [word() for _ in range(60)]
        for _ in range(6):
            texts.append(" ".join(chain))
            for _ in range(2):
                chain[rng.randrange(len(chain))] = word()
    texts += [" ".join([*(word() for _ in range(90)), *passage]) for _ in range(60)]
    texts += [None, "", " \t ", "one", "ONE", "one two", "Two one", "é É", "É é", *["same old text here again"] * 40, "long " * 30_000]
    return texts


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, words):
    texts = copies(words)
    rows = [("x", i, t, 1, None) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "set_id string, doc_id int, text string, at int, component string"), words).collect()
    sets = [plain_set(t, words) for t in texts]
    linked = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = least_reachable(range(len(sets)), linked)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_shingle_sets_have_as_many_members_as_plain_ones():
    texts = [None, "", "a", "A b", "a b c a b c", "é x y", "x\x0by\x0cz\tq", *copies(3)[:50]]
    for words in (1, 2, 5):
        assert [len(s) for s in shingle_sets(texts, words)] == [len(plain_set(t, words)) for t in texts]


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(50)))
    got = near_duplicates(spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (4, 4), (4, 4), (9, 4)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_are_confirmed_on_texts_that_are_read_once(spark):
    """Made-up texts; an id that comes twice, and texts that are missing or empty, are among them."""
    texts = [(1, "a b c d e f g h i j k"), (2, "a b c d e f g h i j"), (3, "x y z"), (3, "x y z"), (4, None), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = spark.createDataFrame([(bytes([k]), k) for k in range(1, 6)], "set_id binary, doc_id long")
    pairs = spark.createDataFrame([(b"\x01", b"\x02"), (b"\x01", b"\x03")], "a binary, b binary")
    found = confirmed(pairs, docs, sets, 2)
    assert [(bytes(r["a"]), bytes(r["b"])) for r in found.collect()] == [(b"\x01", b"\x02")]
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 600)
    edges = [(names[k], names[k + 1]) for k in range(200)] + [(names[250], names[k]) for k in range(251, 500)]
    edges += [(names[501], names[501]), (names[502], names[503]), (names[503], names[502])]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    want = least_reachable(nodes, [e for e in edges if e[0] != e[1]])
    assert len(got) == len(nodes)
    assert dict(map(tuple, got)) == want
