"""Whitened embeddings against numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from trialspark.llm import jobs, whitening


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v] if v is not None else None) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")


def test_bit_planes_give_exact_products():
    x = np.random.default_rng(1).integers(0, 1 << 20, (131, 5))
    products = np.zeros((20, 5, 5), np.int64)
    whitening.add_products(products, whitening.bit_planes(x, 20))
    assert (sum(part << bit for bit, part in enumerate(products)) == x.T @ x).all()


def test_components_equal_those_of_the_covariance(spark, scratch_dir):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    odd = [None, [1.0, float("nan"), 0, 0, 0, 0], [float("inf")] * 6]
    _vectors(spark, [*x, *odd]).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, scratch_dir).toPandas()

    whole = np.floor(64 * x).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    want = (centred @ directions / np.sqrt(values))[:, ::-1]
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert found.shape == (300, 6)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), values[::-1] / values.sum())
    assert (got.groupby("vec_id").deviation.first().to_numpy() == ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert got.identity_error.max() < 1e-9 and set(got.n) == {300}


def test_directions_without_variance_are_no_components(spark):
    table = _vectors(spark, [[i, 2 * i, 5] for i in range(9)] * 2 + [[3]])
    model = whitening.fit_whitening(table)
    assert model.rows == 19 and len(model.explained) == 2
    flat = whitening.fit_whitening(_vectors(spark, [[1, 1]] * 4))
    assert flat.explained == ()
    rows = table.select(whitening.whitened(F.col("embedding"), model).alias("w")).collect()
    assert all(len(r.w.components) == 2 for r in rows)


def test_tables_without_usable_vectors(spark, scratch_dir):
    _vectors(spark, [None, [float("nan")]]).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert jobs.whiten_embeddings(spark, scratch_dir).count() == 0
    assert whitening.fit_whitening(_vectors(spark, [[]])) is None


def test_sums_beyond_64_bits_stay_exact(spark):
    table = _vectors(spark, [[2.0**33, -(2.0**33)], [0.5, 1e300], [-3, 2]] * 5)
    model = whitening.fit_whitening(table, scale=64)
    x = whitening.as_integers(table.toPandas()["embedding"], 64, 0).astype(object)
    assert model.sums == tuple(x.sum(axis=0))
    assert (model.deviations(pd.Series([[0.5, 2.0]])) == 15 * np.array([[32, 128]], object) - x.sum(axis=0)).all()
