"""The byte network's gradients, its held-out accuracy, and odd texts."""

import numpy as np

from feedgate.llm.gru import ByteGru
from feedgate.llm.language import has_letter, held_out, probabilities, train, with_language

SCHEMA = "doc_id long, text string, lang string, score string"


def test_gradients_equal_finite_differences():
    network = ByteGru(3, 4, 1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    rng = np.random.default_rng(0)
    windows, labels = rng.integers(97, 103, (7, 5)).astype(np.uint8), rng.integers(0, 3, 5)
    grads = network.gradients(windows, labels)[1]
    for name, weights in network.weights.items():
        at = (1, 99 if name.startswith("in") else 0)
        old, losses = weights[at], []
        for shift in (1e-4, -1e-4):
            weights[at] = old + shift
            losses.append(network.gradients(windows, labels)[0])
        weights[at] = old
        assert abs(grads[name][at] - (losses[0] - losses[1]) / 2e-4) < 1e-3


def test_every_position_counts_once():
    network = ByteGru(2)
    text = "abc " * 40
    whole = network.pooled(np.frombuffer(text.encode(), np.uint8)[:128].reshape(2, 64).T.copy(), np.zeros(2, int)).sum(axis=1)
    tail = network.pooled(np.frombuffer(text.encode(), np.uint8)[None, -64:].T.copy(), np.array([32])).sum(axis=1)
    assert np.allclose(probabilities(network, ["x", text])[1], (whole + tail) / 160, atol=1e-5)


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    network, languages = train(docs.filter(~held_out()))
    got = with_language(docs.filter(held_out()), network, languages).select("lang", "lang_pred", "score").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)


def test_odd_rows(spark):
    # Made up for this test: two "languages" that use different letters.
    rows = [(i, ("ab ba " if i % 2 else "xy yx ") * (i % 9 + 1), "ab" if i % 2 else "xy", "s") for i in range(200)]
    odd = [(None, None, None, None), (1, "", "ab", "s"), (1, "123 .,!", "ab", "s"), (2, "é", None, None), (3, "ab " * 100_000, None, "s"), (3, "²Ⅷ", None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    network, languages = train(docs)
    assert languages == ["ab", "xy"]
    got = with_language(docs, network, languages).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        assert (r["lang_pred"] == "und") == (not has_letter(r["text"]))
    assert {r["lang_pred"] for r in got if r["doc_id"] == 3 and has_letter(r["text"])} == {"ab"}
    unlabelled = docs.filter("lang IS NULL")
    assert {r["lang_pred"] for r in with_language(unlabelled, *train(unlabelled)).collect()} == {"und"}
    assert with_language(docs.limit(0), network, languages).count() == 0
