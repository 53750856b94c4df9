"""Whitening against a dense eigensolver."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import whitening
from landfall.llm.storage import share_package


@pytest.mark.parametrize("variances", [[9, 4, 1, 1, 1, 0.5], [5, 5, 5, 5, 5, 5], [3, 0, 0, 0, 0, 0], [1e6, 1, 1 - 1e-9, 1e-3, 0, 0]])
def test_leading_components_of_a_matrix(variances):
    turn, _ = np.linalg.qr(np.random.default_rng(4).normal(size=(6, 6)))
    matrix = turn @ np.diag(variances) @ turn.T
    values, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    want = sorted((v for v in variances if v), reverse=True)[:4]
    assert np.allclose(values, want, rtol=1e-9, atol=1e-15 * max(want) * 10)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * max(want))


def test_whitened_vectors_equal_a_dense_solution(spark):
    share_package(spark)
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.1])]
    rows += [(1000 + i, rows[0][1], None) for i in range(50)] + [(None, rows[1][1], "no id")]
    odd = [(2000, None), (2001, []), (2002, [None] * 6), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (2005, [1.0, 2.0]), (2006, [1e30] * 6)]
    table = spark.createDataFrame(rows + [(i, v, "odd") for i, v in odd], "vec_id long, embedding array<float>, N string")
    table = table.withColumn("label", F.col("N"))
    out = whitening.whiten(table)
    assert out.columns == ["vec_id", "label", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    got = out.collect()
    assert len(got) == 4 * len(rows)
    x = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for i, v, _ in rows}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for r in got:
        k = -r["component"]
        away = x[r["vec_id"]] - distinct.mean(axis=0)
        assert abs(r["whitened"]) == pytest.approx(abs(away @ vectors[:, k]) / math.sqrt(values[k]), abs=1e-9)
        assert r["n"] == len(distinct) == 300 and r["explained"] == pytest.approx(values[k] / values.sum())
        assert r["deviation"] == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], distinct.sum(axis=0)))
        assert r["identity_error"] < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    share_package(spark)
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0


def test_far_vectors_keep_exact_deviations():
    learned = whitening.Whitening(1 << 30, np.array([5, -7]), 1.0, np.ones(1), np.array([[1.0, 0.0]]))
    x = np.array([[(1 << 31) - 1, 3]])
    assert learned.deviations(x) == [Decimal((((1 << 31) - 1 << 30) - 5) ** 2 + ((3 << 30) + 7) ** 2)]
