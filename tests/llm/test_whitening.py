"""Whitening against numpy's decomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.queries import whitened_embeddings
from shelfwise.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "c", "n") for i, v in rows], SCHEMA)


def _table(rows, key="vec_id"):
    out = {}
    for r in rows:
        out.setdefault(r[key], {})[r["component"]] = r["whitened"]
    return np.array([[c[k] for k in sorted(c)] for _, c in sorted(out.items())])


def _same_up_to_sign(got, want):
    signs = np.sign((got * want).sum(0))
    np.testing.assert_allclose(got * signs, want, atol=1e-7)


def test_components_equal_numpy(spark):
    random = np.random.default_rng(5)
    x = (random.standard_normal((400, 7)) * [9, 5, 3, 2, 1, 0.5, 0.1] @ random.standard_normal((7, 7)) + 1e4).astype(np.float32)
    odd = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 5), (903, [float("nan")] * 7), (904, [float("inf")] * 7)]
    rows = whiten(_vectors(spark, [*enumerate(x.tolist()), *odd]), 5).collect()
    assert len(rows) == 400 * 5
    x = x.astype(np.float64)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    _same_up_to_sign(_table(rows), ((x - x.mean(0)) @ vectors / np.sqrt(values))[:, :5])
    shares = {r.component: r.explained for r in rows}
    np.testing.assert_allclose([shares[k] for k in range(1, 6)], (values / values.sum())[:5], rtol=1e-9)
    assert {r.n for r in rows} == {400} and max(r.identity_error for r in rows) < 1e-9


def test_directions_without_variance_are_left_out(spark):
    flat = [(i, [float(i % 3), 2.0 * (i % 3), 7.0]) for i in range(9)]
    rows = whiten(_vectors(spark, [*flat, *flat]).withColumn("vec_id", F.when(F.col("vec_id") > 0, F.col("vec_id")))).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 18
    assert rows[0].explained == pytest.approx(1)
    assert whiten(_vectors(spark, [(1, [3.0, 4.0])] * 4)).count() == 0
    assert whiten(_vectors(spark, [])).count() == 0


def test_vectors_of_different_length_are_refused(spark):
    with pytest.raises(ValueError, match="1 to 2"):
        whiten(_vectors(spark, [(1, [3.0, 4.0]), (2, [3.0])]))


def test_embedding_query(spark, tmp_path):
    x = np.random.default_rng(8).standard_normal((150, 40)).astype(np.float32)
    rows = [*enumerate(x.tolist()), (999, None)]
    _vectors(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path))
    assert dict(found.dtypes) == {
        "vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint",
        "whitened": "double", "explained": "double", "identity_error": "double",
    }
    found = found.collect()
    steps = np.floor(64 * x.astype(np.float64)).astype(np.int64) + 1_000_000
    off = 150 * steps - steps.sum(0)
    assert {(r.vec_id, r.deviation) for r in found} == set(enumerate((off**2).sum(1).tolist()))
    assert len(found) == 150 * 32 and max(r.identity_error for r in found) < 1e-9

    _vectors(spark, []).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path / "none")).count() == 0
