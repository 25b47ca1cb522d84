"""Components equal those of numpy's eigenvalue routine; whitened values have the identity as covariance."""

import numpy as np
import pytest

from feedgate.llm.whitening import components, fixed_point, orthogonal_factor, whiten


@pytest.mark.parametrize("spectrum", [[5, 4, 3, 2, 1, 0.5], [1e9, 1e3, 1, 1e-3, 0], [2, 2, 2, 1, 1], [3, 3, 3], [1, 0, -1, 0], [7], range(1, 80), [2, 1, 0]])
def test_components_of_known_spectra(spectrum):
    values = np.sort(np.array(spectrum, float))[::-1]
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    matrix = q * values @ q.T
    for count in (1, len(values)):
        got, vectors = components((matrix + matrix.T) / 2, count)
        scale = np.abs(values).max()
        assert np.allclose(got, values[:count], atol=1e-13 * scale * len(values))
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * got, atol=1e-12 * scale * len(values))


def test_polar_factor_of_an_ill_conditioned_matrix():
    rng = np.random.default_rng(2)
    u, _, v = np.linalg.svd(rng.standard_normal((12, 12)))
    assert np.allclose(orthogonal_factor(u * np.logspace(0, -11, 12) @ v), u @ v, atol=1e-4)


def test_whitened_values_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.floor(1024 * rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12))).astype(int) + 100_000
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, component int").repartition(5), 8).toPandas()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((want * found).sum(0))
    assert np.allclose(found * signs, want, atol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:8] / values.sum(), rtol=1e-9)
    exact = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert (got.drop_duplicates("vec_id").set_index("vec_id")["deviation"].sort_index() == exact).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, -1.0]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, None), (6, []), (7, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", fixed_point("embedding").alias("vector"))
    got = whiten(vectors).collect()
    # The vectors of length 2 lie on a line, and the only one of length 3 has no variance.
    assert sorted((r["vec_id"] or 0, r["component"], r["n"]) for r in got) == [(0, 1, 3), (1, 1, 3), (1, 1, 3)]
    assert abs(sum(r["whitened"] for r in got)) < 1e-12
    assert whiten(vectors.limit(0)).count() == 0


def test_deviations_beyond_64_bits(spark):
    got = whiten(spark.createDataFrame([(1, [0]), (2, [2**33]), (3, [2**20])], "vec_id long, vector array<long>")).collect()
    exact = [(3 * x - 2**33 - 2**20) ** 2 for x in (0, 2**33, 2**20)]
    assert [r["deviation"] for r in sorted(got)] == [e if e < 2**63 else None for e in exact]
