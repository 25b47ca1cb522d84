"""Recall of the prefix forest against all inner products, and exactness of what it returns."""

import numpy as np
from pyspark.sql import functions as F

from feedgate.llm.nearest import PrefixForest, nearest, searchable

SCHEMA = "vec_id long, embedding array<float>, row string, block string, score double"


def test_recall_order_and_scores(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 3, (3000, 1))).astype(np.float32)
    vectors[100:400] = vectors[100] + rng.normal(size=(300, 24)) * 1e-3
    vectors[500:520] = vectors[500]
    rows = [(k, v.tolist(), "x", None, 1.0) for k, v in enumerate(vectors)]
    rows += [(9000 + k, v, None, None, None) for k, v in enumerate([None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]])]
    table = searchable(spark.createDataFrame(rows, SCHEMA))
    got = nearest(table.filter(F.col("vec_id") % 20 == 0), table).orderBy("query_id", "rank").collect()
    exact = vectors.astype(np.float64)
    hits = []
    for query in range(0, 3000, 20):
        found = [r for r in got if r["query_id"] == query]
        assert [r["rank"] for r in found] == list(range(1, 21))
        scores = exact @ exact[query]
        assert np.allclose([scores[r["vec_id"]] for r in found], [r["score"] for r in found], rtol=1e-12, atol=1e-12)
        assert [(-r["score"], r["vec_id"]) for r in found] == sorted((-r["score"], r["vec_id"]) for r in found)
        scores[query] = -np.inf
        hits.append(len({r["vec_id"] for r in found} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist())) / 20)
    assert np.mean(hits) > 0.9
    assert len(got) == 150 * 20


def test_few_rows_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0], None, None, None)] * 2 + [(3, [-1.0, 0.5], None, None, None)]
    table = searchable(spark.createDataFrame(rows, SCHEMA))
    got = nearest(table.filter("vec_id = 0"), table).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [(0, 1, 0), (0, 1, 0), (0, 2, 3), (0, 2, 3)]
    empty = searchable(spark.createDataFrame([], SCHEMA))
    assert nearest(empty, empty).count() == 0


class _Read:
    """Vectors that note which rows are taken from them."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.taken = rows, []

    def __len__(self) -> int:
        return len(self.rows)

    def take(self, at: np.ndarray, axis: int) -> np.ndarray:
        self.taken += at.tolist()
        return self.rows.take(at, axis)


def test_a_query_scores_no_vector_twice():
    vectors = np.random.default_rng(4).normal(size=(2000, 24))
    vectors[10:14] = vectors[10]
    ids = np.arange(2000) // 2  # every id comes twice
    forest = PrefixForest(vectors, float(np.linalg.norm(vectors, axis=1).max()) * (1 + 1e-9))
    forest.vectors = read = _Read(vectors)
    for query in (10, 500):
        read.taken = []
        [(rows, scores)] = forest.search(vectors[[query]], np.array([query]), ids, 20)
        assert len(read.taken) == len(set(read.taken)) and query not in read.taken
        assert set(rows.tolist()) <= set(read.taken)
        assert np.allclose(scores, vectors[rows] @ vectors[query], rtol=1e-12, atol=1e-12)
        assert len(rows) == 20
