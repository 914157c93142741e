"""Whitened embeddings against exact arithmetic on made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlake.llm.whitening import COMPONENTS, cross_products, scaled, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("high", [1, 2, 100, 2**20, 2**33])
def test_cross_products_are_exact(high):
    x = np.random.default_rng(high).integers(0, high, (130, 5))
    whole = x.astype(object)
    assert (cross_products(x) == whole.T @ whole).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    mixing = rng.normal(size=(20, 20))
    x = rng.normal(size=(300, 20)) @ mixing * 0.2 + 3
    odd = [None, [], [1.0] * 19 + [None], [1.0] * 19 + [float("nan")], [1.0] * 19 + [float("inf")]]
    rows = [*enumerate(x.tolist()), *enumerate(x[:40].tolist(), 1000), *enumerate(odd, 2000)]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA).repartition(4)
    found = {(r.vec_id, r.component): r for r in whitened_vectors(df).collect()}
    assert len(found) == 340 * COMPONENTS

    used = df.where("vec_id < 2000").select("vec_id", scaled(F.col("embedding")).alias("x")).collect()
    whole = {r.vec_id: np.array(r.x, object) for r in used}
    fit = np.array(sorted({tuple(v) for v in whole.values()}), object)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums).astype(float) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    for (vec_id, component), row in found.items():
        k = component - 1
        exact = n * whole[vec_id] - sums
        assert (row.n, row.deviation) == (n, sum(int(v) ** 2 for v in exact))
        expected = np.array([float(Fraction(int(v), n)) for v in exact]) @ axes[:, k] / variances[k] ** 0.5
        assert abs(row.whitened) == pytest.approx(abs(expected), rel=1e-6, abs=1e-6)
        assert row.explained == pytest.approx(variances[k] / variances.sum(), rel=1e-9)
        assert 0 <= row.identity_error < 1e-9
    first = np.array([[found[i, k + 1].whitened for k in range(COMPONENTS)] for i in range(300)])
    assert np.abs(np.cov(first.T, bias=True) - np.eye(COMPONENTS)).max() < 0.02  # one sign for all rows


def test_odd_tables(spark):
    def run(rows):
        return whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()

    assert run([]) == []
    assert run([(1, None, None)]) == []
    alone = run([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None)])
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in alone] == [(1, 0, None, None)] * 4
    apart = run([(i, [float(i % 7), float(i)][:1 + i % 2], None) for i in range(20)])
    assert {(r.vec_id % 2, r.component) for r in apart} == {(0, 1), (1, 1), (1, 2)}
    assert all(r.identity_error < 1e-9 for r in apart)
    large = run([(i, [i * 1e10, 1.0], None) for i in range(3)])
    assert {r.vec_id: r.deviation for r in large} == {0: None, 1: 0, 2: None}
