import math

import numpy as np
import pytest

from tryline.llm.whitening import Whitening, whiten
from tryline.sources.tables import read_table


def plain_whitening(rows, components=4):
    """Eigenvectors of the covariance of all distinct vectors, held in memory."""
    good = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(256 * float(c)) for c in v] for _, v in good])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    deviation = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
    return [i for i, _ in good], n, deviation, (x - sums / n) @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def compare(found, rows, components=4):
    ids, n, deviation, whitened, explained = plain_whitening(rows, components)
    table = {(r.vec_id, r.component): r for r in found}
    assert len(found) == len(ids) * components
    got = np.array([[table[i, c + 1].whitened for c in range(components)] for i in ids])
    signs = np.sign((got * whitened).sum(axis=0))
    assert np.allclose(got * signs, whitened, rtol=1e-7, atol=1e-7)
    assert [int(table[i, 1].deviation) for i in ids] == deviation
    for row in found:
        assert row.n == n and row.identity_error < 1e-9
        assert row.explained == pytest.approx(explained[row.component - 1], rel=1e-9)


def test_matches_eigenvectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(400, 6)) * [9, 5, 3, 1, 0.2, 0.02]
    rows = [(i, v) for i, v in enumerate((base @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).tolist())]
    rows += [(400 + i, rows[3][1]) for i in range(50)]  # made up: copies and unusable vectors
    rows += [(500, None), (501, []), (502, [None] * 6), (503, [math.nan] + [0.0] * 5), (504, [math.inf] + [0.0] * 5)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    compare(found, rows)


def test_directions_without_variance_have_no_component(spark):
    rng = np.random.default_rng(6)
    flat = rng.integers(-50, 50, size=(200, 2))
    rows = [(i, [float(a), float(b), float(a + b), 7.0]) for i, (a, b) in enumerate(flat.tolist())]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=4).collect()
    assert {r.component for r in found} == {1, 2}
    compare(found, rows, components=2)


def test_odd_tables(spark):
    schema = "vec_id string, embedding array<float>, whitened string"
    rows = [("a", [0.0, 1.0], None), ("a", [0.0, 1.0], "x"), (None, [1.0, 3.0], None), ("c", [1.0], None)]
    table = spark.createDataFrame(rows, schema)
    found = whiten(table).collect()
    assert sorted(((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in found), key=str) == [("a", 1, 1), ("a", 1, 1), (None, 1, 1)]
    assert whiten(table.limit(0)).collect() == [] and whiten(table.where("vec_id = 'a'")).collect() == []


def test_large_deviations_stay_exact():
    fitted = Whitening(10**12, np.array([5, 7]), np.eye(2), np.ones(2), 2.0)
    assert int(fitted.deviations(np.array([[300, -200]]))[0].as_py()) == (300 * 10**12 - 5) ** 2 + (200 * 10**12 + 7) ** 2


def test_given_embeddings(spark, sf001):
    from tryline.llm.queries import whitened_embeddings

    rows = [(r.vec_id, r.embedding) for r in read_table(spark, sf001, "embeddings").collect()]
    compare(whitened_embeddings(spark, sf001).collect(), rows)
