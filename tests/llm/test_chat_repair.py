"""Repairs equal those of a search over all edits, whole and in blocks."""

import hashlib
import itertools
import random

import pytest

from feedgate.llm import chat_repair
from feedgate.llm.chat_repair import parse, placed_turns, repair_plans, repaired_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def sound(roles: str) -> bool:
    rest = roles.removeprefix("s")
    return not roles or (rest != "" and rest == "ua" * (len(rest) // 2))


def search(turns):
    """The least (cost, audit) of all edits, by trying every one with at most one insertion at a place and two in all."""
    best = None
    gaps = [g for g in itertools.product(["", "u", "a"], repeat=len(turns) + 1) if sum(map(bool, g)) <= 2]
    for edits in itertools.product("DKua", repeat=len(turns)):
        if any(f in "bd" and e != "D" for e, (_, f) in zip(edits, turns)):
            continue
        price = sum({"D": 2, "K": 0}.get(e, 1) + 5 * (e != "D" and f == "t") for e, (_, f) in zip(edits, turns))
        for gap in gaps:
            roles, audit = gap[0], "I" * len(gap[0])
            for edit, added, (initial, _) in zip(edits, gap[1:], turns):
                roles += {"D": "", "K": initial}.get(edit, edit) + added
                audit += {"u": "R", "a": "R"}.get(edit, edit) + "I" * len(added)
            if sound(roles):
                found = price + 5 * sum(map(bool, gap)), audit
                best = min(best or found, found)
    return best


def test_cheapest_repair_against_all_edits():
    rng = random.Random(1)
    for _ in range(250):
        turns = [(rng.choice("suax"), rng.choice("----tbd")) for _ in range(rng.randrange(5))]
        tops = parse(turns)
        assert min(tops[t] for t in chat_repair.COMPLETE if t in tops) == search(turns), turns


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up turns in conversations of up to 60, one without an id."""
    rng = random.Random(2)
    texts = ["Yes.", "No!", "", " \t", "why", "Well. ", "ok?\n", "a "]
    rows = []
    for conversation in [None, *range(25)]:
        for turn in range(rng.randrange(1, 60)):
            text = rng.choice(texts) if rng.random() < 0.3 else f"Answer {turn}."
            rows.append((conversation, rng.choice([turn, turn, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), text, 1))
    return rows


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3]))
    seen, codes = set(), []
    for _, _, role, text, _ in rows:
        role, bare = role or "", text.strip(" \t\n\v\f\r")
        codes.append((role[:1] or " ", "b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t"))
        seen.add((role, text))
    tops = parse(codes)
    cost, audit = min(tops[t] for t in chat_repair.COMPLETE if t in tops)
    left, out, system = iter(rows), [], (len(audit) - audit.count("D")) % 2
    for edit in audit:
        row = None if edit == "I" else next(left)
        if edit != "D":
            role = ["user", "assistant"][(len(out) - system) % 2]
            out.append(f"{row[2]}:{row[3]}" if edit == "K" else f"{role}:{row[3] if row else ''}")
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = "".join(f for _, f in codes)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("bits", [chat_repair.BLOCK_BITS, 2])
def test_conversations_whole_and_in_blocks(spark, turns, monkeypatch, bits):
    monkeypatch.setattr(chat_repair, "BLOCK_BITS", bits)
    ids = spark.createDataFrame([(c,) for c in [None, *range(26), 3]], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repaired_digests(spark.createDataFrame(turns, SCHEMA), ids).collect()}
    assert len(got) == 27 and got.pop(25) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conversation, found in got.items():
        assert found == expected([r for r in turns if r[0] == conversation]), conversation


def test_an_empty_table(spark):
    placed = placed_turns(spark.createDataFrame([], SCHEMA))
    assert repair_plans(placed).count() == 0
