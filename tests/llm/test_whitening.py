"""Whitened vectors against a dense computation with numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import whitening
from martkit.llm.work import ROW

SCHEMA = f"{ROW} long, vector array<double>, `index` string, id string, whitened string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in enumerate(vectors)], SCHEMA)


def test_whitening_equals_the_dense_computation(spark):
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(600, 6)) @ rng.normal(size=(6, 6)) + 1e6
    vectors = [list(map(float, v)) for v in mixed] + [list(map(float, mixed[0]))] * 300  # one common vector
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    found, fit = whitening.whiten(_frame(spark, vectors + odd).repartition(5), components=4)
    got = {r[ROW]: r.whitened for r in found.collect()}
    assert sorted(got) == list(range(900))

    values, directions = np.linalg.eigh(np.cov(mixed, rowvar=False, bias=True))
    order = np.argsort(-values)[:4]
    want = (np.array(vectors) - mixed.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order])
    have = np.array([got[i] for i in range(900)])
    signs = np.sign((want * have).sum(axis=0))
    assert np.allclose(have * signs, want, atol=1e-6)
    assert fit.n == 600 and fit.identity_error < 1e-9
    assert np.allclose(fit.variances / fit.total_variance, values[order] / values.sum())


def test_constant_directions_have_no_component(spark):
    vectors = [[float(i), 7.0, float(i)] for i in range(20)]
    found, fit = whitening.whiten(_frame(spark, vectors))
    assert len(fit.variances) == 1 and all(len(r.whitened) == 1 for r in found.collect())


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_without_variance_there_is_no_result(spark, vectors):
    assert whitening.whiten(_frame(spark, vectors)) is None


def test_integers_are_usable_too(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3, None])], "id long, v array<long>")
    assert [r.id for r in df.filter(whitening.usable(F.col("v"))).collect()] == [1]
