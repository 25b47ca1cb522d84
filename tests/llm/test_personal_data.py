"""Spans of personal data against Python's regular expressions, and identifiers found by context.

All addresses and numbers are made up for the tests.
"""

import random
import re

from feedgate.llm.personal_data import FORMS, personal_data, redacted

SCHEMA = "doc_id long, text string, email string, start int, identifiers string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return kind == "email" or 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in PLAIN.items()}


def test_spans_equal_those_of_plain_expressions(spark):
    rng = random.Random(1)
    parts = ["a@b.c", "_d@e.f", "é", "𝄞", " ", " ", ".", "-", "@", "+", "1", "2.3.4.5", "255.0.00.1", "256.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (504) 555-2652", "(", ")", "x" * 9, "00", "+49 30 12345678"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(600)]
    texts += [None, "", "a" * 60_000, "1" * 60_000, "1 " * 30_000, "a@" + "b." * 20_000, "+" * 20_000, "+1" + "(" * 20_000, "a.b@c.de " * 300]
    got = personal_data(spark.createDataFrame([(k, t, "x", 1, "x") for k, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        assert {k: [(s["start"], s["end"]) for s in r[k]] for k in FORMS} == plain_spans(texts[r["doc_id"]]), texts[r["doc_id"]][:200]


def contextual(spark):
    rows = [f"Some words. Reach member: m{k}@mail.example.org today" for k in range(12)]
    rows += ["Plain text, reach member: XK-48213 soon", "Plain text, part number XK-48213 sold", *(f"order number {k}0000 of the year" for k in range(30))]
    return spark.createDataFrame([(k, t, "x", 1, "x") for k, t in enumerate(rows)], SCHEMA), rows


def test_patterns_of_seeds_give_away_other_identifiers(spark):
    docs, rows = contextual(spark)
    found = {rows[r["doc_id"]][s["start"] : s["end"]] for r in personal_data(docs).collect() for s in r["id"]}
    assert found == {"XK-48213"}


def test_long_keys_give_away_other_secrets(spark):
    keys = [f"{k:x}c0ffee" + "4b1d" * 8 for k in range(1, 10)]  # made up for this test
    rows = [f'Then set token = "{k}" again' for k in keys] + ['Now set token = "short-2048-key" here']
    rows += [f'The file has sha256 = "{k[::-1]}" as always' for k in keys]
    docs = spark.createDataFrame([(k, t, "x", 1, "x") for k, t in enumerate(rows)], SCHEMA)
    found = {rows[r["doc_id"]][s["start"] : s["end"]] for r in personal_data(docs).collect() for s in r["id"]}
    assert found == {*keys, "short-2048-key"}


def test_redaction_keeps_all_other_text(spark):
    docs, rows = contextual(spark)
    texts = [None, "", "a@b.cd and 10.0.0.1, é+1 (504) 555-2652!", "+4111 1111 1111 1111 x"]
    docs = docs.union(spark.createDataFrame([(100 + k, t, "x", 1, "x") for k, t in enumerate(texts)] * 2, SCHEMA))
    got = redacted(docs, personal_data(docs))
    assert got.columns == docs.columns
    by_id = {r["doc_id"]: r["text"] for r in got.collect()}
    assert got.count() == len(rows) + 2 * len(texts)
    assert by_id[12] == "Plain text, reach member: [ID] soon"
    assert by_id[13] == rows[13]
    assert [by_id[100 + k] for k in range(4)] == [None, "", "[EMAIL] and [IP], é[PHONE]!", "+[CARD] x"]


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
