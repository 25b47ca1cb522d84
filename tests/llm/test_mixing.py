"""The schedule stays within a block of every weight and uses every document."""

from collections import Counter

import pytest

from feedgate.llm.mixing import period_shares, pfair_period, schedule

SCHEMA = "slot string, doc_id long, text string, source string, of long"


@pytest.mark.parametrize("weights", [[1], [1, 1], [5, 3, 2], [0.9, 0.05, 0.05], [1 / 3] * 3, [50, 20, 10, 7, 5, 3, 2, 1, 1, 1], [1e-9, 1]])
def test_every_source_stays_less_than_a_block_from_its_share(weights):
    shares = period_shares(weights, 1000)
    assert sum(shares) == 1000 and min(shares) >= 1
    used = Counter()
    for slot, source in enumerate(pfair_period(shares), 1):
        used[source] += 1
        assert all(abs(used[i] - slot * share / 1000) < 1 for i, share in enumerate(shares))
    assert [used[i] for i in range(len(shares))] == shares


def test_all_documents_are_used_and_weights_are_met(spark):
    rows = [("x", i, "word " * (1 + i % 7), f"s{i % 3}" if i % 5 else "big", 1) for i in range(3000)]
    rows += [("x", None, None, None, None), ("x", 5, "again", "", 1), ("x", 5, "again", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = {"big": 0.5, "s0": 0.2, "s1": 0.1, "s2": 0.1, None: 0.05, "": 0.05}
    got = schedule(docs, weights, block_chars=500).collect()
    first = Counter((r["doc_id"], r["source"]) for r in got if r["epoch"] == 0)
    assert first == Counter((r[1], r[3]) for r in rows)
    slots = {r["slot"]: r["source"] for r in got}
    end = max(slots) + 1
    for source in ("big", "s0", "s1", "s2"):
        assert abs(sum(s == source for s in slots.values()) - weights[source] * end) <= 1 + end / 1000
    assert all(len({r["source"] for r in got if r["slot"] == s}) == 1 for s in list(slots)[:50])


def test_empty_table(spark):
    assert schedule(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
