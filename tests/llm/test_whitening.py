from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.llm.whitening import Spectrum, fit_whitening, whitened_embeddings

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def written(spark, scratch, rows):
    spark.createDataFrame(rows, EMBEDDINGS).selectExpr("*", "1 AS x", "2 AS component").write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


def test_updates_equal_a_full_decomposition():
    rng = np.random.default_rng(1)
    low_rank = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 12))
    repeated = np.repeat(np.eye(12)[:5], 4, 0) * 7
    for rows in (rng.normal(size=(200, 12)) * np.logspace(0, 6, 12), low_rank, repeated, np.zeros((3, 12)), np.ones((9, 12))):
        spectrum = Spectrum(12)
        for v in rows:
            spectrum.add(v)
        scatter = rows.T @ rows
        size = max(np.abs(scatter).max(), 1)
        assert np.allclose(spectrum.vectors @ np.diag(spectrum.values) @ spectrum.vectors.T, scatter, rtol=0, atol=1e-12 * size)
        assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(12), rtol=0, atol=1e-12)


@pytest.mark.parametrize("dimensions,count", [(24, 700), (5, 40), (20, 12)])
def test_equals_brute_force(spark, scratch, dimensions, count):
    rng = np.random.default_rng(dimensions)
    given = (rng.normal(size=(count, dimensions)) * np.linspace(0.3, 4, dimensions)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(given)]
    rows += [(count, given[0].tolist(), None), (count + 1, None, 1), (count + 2, [float("nan")] * dimensions, 1),
             (count + 3, [None] * dimensions, 1), (count + 4, [1.0], 1), (count + 5, [], 1)]
    found = whitened_embeddings(spark, written(spark, scratch, rows)).toPandas()

    x = np.floor(64 * given.astype(float)).astype(int) + 1_000_000
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(0)
    fit = np.unique(x, axis=0) - sums / n
    values, vectors = np.linalg.eigh(fit.T @ fit / n)
    k = min(16, dimensions, n - 1)
    assert sorted(set(found["vec_id"])) == list(range(count + 1)) and len(found) == (count + 1) * k
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for component in range(1, k + 1):
        one = found[found["component"] == component].sort_values("vec_id")
        expected = (np.vstack([x, x[:1]]) - sums / n) @ vectors[:, -component] / np.sqrt(values[-component])
        got = one["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got @ expected), expected, rtol=0, atol=1e-8)
        assert np.allclose(one["explained"], values[-component] / values.sum(), rtol=1e-9)
        assert one["deviation"].tolist() == ((n * np.vstack([x, x[:1]]) - sums) ** 2).sum(1).tolist()


def test_tables_without_variance(spark, scratch):
    assert whitened_embeddings(spark, written(spark, f"{scratch}/a", [(1, None, 1)])).collect() == []
    assert whitened_embeddings(spark, written(spark, f"{scratch}/b", [])).collect() == []
    assert whitened_embeddings(spark, written(spark, f"{scratch}/c", [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)])).collect() == []


def test_many_partitions_give_the_same_components(spark):
    rng = np.random.default_rng(3)
    fit = spark.createDataFrame([(v.tolist(),) for v in rng.integers(-900, 900, (400, 6))], "x array<long>")
    one, many = (fit_whitening(fit.repartition(n)) for n in (1, 40))
    assert np.allclose(np.abs(one.components), np.abs(many.components), rtol=1e-10) and one.sums.tolist() == many.sums.tolist()
