"""Whitened embeddings against a plain computation over all rows."""

import numpy as np

from skytrace.llm.whitening import SHIFT, STEPS, whiten

SCHEMA = "vec_id long, embedding array<float>, id string, vector int"


def test_whitening_equals_a_plain_computation(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(200, 6)).astype(np.float32)
    vectors[50:120] = vectors[0]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(k % 190, [float(c) for c in v], "x", 1) for k, v in enumerate(vectors)] + [(500 + k, v, None, None) for k, v in enumerate(odd)]
    found, fit = whiten(spark.createDataFrame(rows, SCHEMA), components=4)
    x = np.floor(vectors.astype(float) * STEPS).astype(np.int64) + SHIFT
    sums = x.sum(axis=0)
    apart = 200 * x - sums
    values, axes = np.linalg.eigh(np.cov((apart / 200).T, bias=True))
    expected = apart / 200 @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = sorted((r["id"], int(r["deviation"]), r["whitened"]) for r in found.collect())
    wanted = sorted((k % 190, int((a ** 2).sum()), tuple(e)) for k, (a, e) in enumerate(zip(apart, expected)))
    assert [g[:2] for g in got] == [w[:2] for w in wanted]
    assert np.allclose(np.abs([g[2] for g in got]), np.abs([w[2] for w in wanted]), atol=1e-9)
    assert fit["n"] == 200 and fit["identity_error"] < 1e-9
    assert np.allclose(fit["explained"], values[::-1][:4] / values.sum())


def test_copies_can_count_once(spark):
    rows = [(k, [1.0, 0.0] if k < 8 else [0.0, float(k)], None, None) for k in range(10)]
    _, fit = whiten(spark.createDataFrame(rows, SCHEMA), count_copies=False)
    assert fit["n"] == 3


def test_degenerate_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA))[0].count() == 0
    # Equal vectors of unequal length have no direction to whiten.
    rows, fit = whiten(spark.createDataFrame([(1, [0.5], None, None), (2, [0.5, 0.0], None, None)], SCHEMA))
    assert [(int(r["deviation"]), r["whitened"]) for r in rows.collect()] == [(0, []), (0, [])] and fit["explained"] == []
    huge = spark.createDataFrame([(k, [float(k * 2 ** 33), 0.0], None, None) for k in range(3)], SCHEMA)
    assert sorted(int(r["deviation"]) for r in whiten(huge)[0].collect()) == [0, (3 * 2 ** 39) ** 2, (3 * 2 ** 39) ** 2]
