"""Whitening: exact sums against plain arithmetic, the identity, and odd rows."""

import numpy as np
import pytest

from shelfprice.llm import whitening


def test_cross_products_are_exact():
    draw = np.random.default_rng(2)
    for rows, width, most in [(1, 3, 5), (64, 2, 1), (130, 5, 1 << 20), (77, 3, 1 << 45)]:
        matrix = draw.integers(-most, most, (rows, width), endpoint=True)
        sums, products = whitening.cross_products(matrix)
        exact = matrix.astype(object)
        assert sums == exact.sum(axis=0).tolist() and products == (exact.T @ exact).tolist()


def embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, whitened int").repartition(3).write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return whitening.whitened_embeddings(spark, str(folder)).toPandas()


def test_whitened_vectors_have_identity_covariance(spark, tmp_path):
    draw = np.random.default_rng(7)
    vectors = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5))).astype("f4")
    vectors[:, 4] = vectors[:, 3]  # one direction in which no vectors differ
    vectors[7] = vectors[6]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(i, v.tolist(), "own", 1) for i, v in enumerate(vectors)] + [(900 + i, v, None, None) for i, v in enumerate(odd)]
    found = embeddings(spark, tmp_path, rows)
    assert sorted(found["vec_id"].unique()) == list(range(300)) and set(found["n"]) == {300}
    whole = np.floor(64 * vectors.astype("f8")).astype("i8") + 1_000_000
    centred = 300 * whole - whole.sum(axis=0)
    first = found[found["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == (centred**2).sum(axis=1).tolist()
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert white.shape == (300, 4) and np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9
    assert found["identity_error"].max() < 1e-9
    assert found.groupby("component")["explained"].first().sum() == pytest.approx(1)


def test_tables_without_variance(spark, tmp_path):
    assert len(embeddings(spark, tmp_path / "none", [(1, None, None, None)])) == 0
    assert len(embeddings(spark, tmp_path / "alike", [(i, [0.5, 0.25], None, None) for i in range(3)])) == 0
