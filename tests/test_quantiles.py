"""Exact quantiles by range narrowing agree with a sort, ties and groups included."""

import numpy as np
import pytest

from skytrace.operators.quantiles import exact_quantiles


def reference(values, q):
    v = np.sort(np.asarray(values, dtype=float))
    pos = q * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] if lo == hi else (hi - pos) * v[lo] + (pos - lo) * v[hi]


@pytest.mark.parametrize("max_candidates", [200_000, 60])
def test_exact_quantiles_match_sorting(spark, max_candidates):
    rng = np.random.default_rng(7)
    a = rng.normal(0, 1, 3000)
    b = np.concatenate([np.zeros(2000), rng.uniform(0, 5, 500)])  # heavy ties at zero
    rows = [(int(i % 2), float(a[i]), float(b[i % len(b)]) if i < 2500 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, ["g"], accuracy=50, max_candidates=max_candidates).collect()
    for row in got:
        idx = 1 if row["column_name"] == "a" else 2
        vals = [r[idx] for r in rows if r[0] == row["g"] and r[idx] is not None]
        assert row["n"] == len(vals)
        for i, q in enumerate(probs):
            assert row[f"q{i}"] == pytest.approx(reference(vals, q), abs=1e-12)


def test_single_value_and_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None)], "a double, b double")
    got = {r["column_name"]: r for r in exact_quantiles(df, ["a", "b"], [0.5]).collect()}
    assert got["a"]["q0"] == 1.0 and "b" not in got
