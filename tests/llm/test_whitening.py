"""Whitening against plain whole-number sums and numpy covariances, on vectors made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Row

from colophon.llm.whitening import cross_products, embedding_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, deviation int, id int"


def _table(spark, vectors):
    return spark.createDataFrame([Row(vec_id=i, embedding=v, deviation=0, id=7) for i, v in enumerate(vectors)], SCHEMA)


def _numbers(vectors, width):
    return [[math.floor(64 * float(np.float32(x))) + 1000000 for x in [*v, *[0.0] * (width - len(v))]] for v in vectors]


def test_shared_bits_give_exact_products():
    x = np.random.default_rng(1).integers(0, 1 << 11, (777, 9))
    assert (np.triu(cross_products(x, 11)) == np.triu(x.T @ x)).all()


def _check(rows, error, vectors, width, components):
    x = _numbers(vectors, width)
    n, sums = len(x), [sum(c) for c in zip(*x)]
    want = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x]
    rows = sorted(rows, key=lambda r: r.id)
    assert [int(r.deviation) for r in rows] == want
    white = np.array([r.whitened for r in rows])
    assert white.shape == (n, components)
    assert np.abs(np.cov(white.T, bias=True) - np.eye(components)).max() < 1e-9 and error < 1e-9
    # Together with the scale, components span the same space as those of a plain covariance.
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(row, sums)] for row in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    plain = centred @ axes[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])
    assert np.abs(np.abs((plain * white).mean(axis=0)) - 1).max() < 1e-9
    return values[::-1][:components] / values.sum()


def test_whitening_matches_plain_sums(spark):
    r = np.random.default_rng(2)
    sound = (r.standard_normal((300, 12)) * np.arange(1, 13) + 5).tolist()
    sound += [sound[0]] * 40 + [[1.0] * 5, []]  # repeated and short vectors
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf"), *[0.0] * 11]]
    rows, model, error = whiten(_table(spark, sound + odd).repartition(3), "vec_id", "embedding", 6)
    assert model.count == len(sound) and rows.columns == ["id", "deviation", "whitened"]
    share = _check(rows.collect(), error, sound, 12, 6)
    assert model.explained == pytest.approx(share, rel=1e-9)


def test_without_variance_there_are_no_components(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]], [[0.5, 0.5]] * 3):
        rows, _, error = whiten(_table(spark, vectors), "vec_id", "embedding")
        assert error is None and all(r.whitened == [] and r.deviation == 0 for r in rows.collect())
    rows, model, _ = whiten(_table(spark, [[1.0, 3.0], [2.0, 3.0]]), "vec_id", "embedding")
    assert sorted(abs(r.whitened[0]) for r in rows.collect()) == pytest.approx([1.0, 1.0]) and len(model.explained) == 1
    with pytest.raises(ValueError, match="apart"):
        whiten(_table(spark, [[1e30], [0.0]]), "vec_id", "embedding")


def test_every_row_has_its_components(spark, sf0001):
    table = {r.vec_id: list(r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    got = embedding_whitening(spark, sf0001).toPandas()
    assert len(got) == 32 * len(table) and got.n.eq(len(table)).all() and got.identity_error.max() < 1e-4
    x = _numbers([v for _, v in sorted(table.items())], 64)
    sums = [sum(c) for c in zip(*x)]
    want = {i: sum((len(x) * a - s) ** 2 for a, s in zip(row, sums)) for i, row in zip(sorted(table), x)}
    assert dict(zip(got.vec_id, got.deviation)) == want
    first = got[got.component == 1].explained.iloc[0]
    assert first == got.explained.max()
