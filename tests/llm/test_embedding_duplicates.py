"""Links between near-equal vectors against all pairs."""

import numpy as np

from feedgate.llm.embedding_duplicates import embedding_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, node string, list int"


def made_up_vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    near = base[rng.integers(0, 6, 260)] + rng.normal(size=(260, 16)) * rng.uniform(0.02, 0.25, (260, 1))
    return np.concatenate([base, near, near[:30], rng.normal(size=(200, 16))]).astype(np.float32) * 3


def test_links_equal_those_of_all_pairs(spark):
    vectors = made_up_vectors()
    labels = [int(k) % 2 if k % 11 else None for k in range(len(vectors))]
    rows = [(k, v.tolist(), label, "x", 1) for k, (v, label) in enumerate(zip(vectors, labels))]
    n = len(rows)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0]]
    rows += [(n + k, v, 0, None, None) for k, v in enumerate(odd)] + [(None, vectors[0].tolist(), 0, None, None)]
    got = embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & np.array([[a == b and a is not None for b in labels] for a in labels])
    np.fill_diagonal(linked, False)
    root = np.arange(n)
    for _ in range(n):
        least = np.where(linked, root[None], n).min(axis=1)
        if (least >= root).all():
            break
        root = np.minimum(root, least)
    want = {k: (int(linked[k].sum()), int(root[k])) for k in range(n)} | {n + k: (0, n + k) for k in range(len(odd))} | {None: (0, None)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want


def test_empty_table(spark):
    assert embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
