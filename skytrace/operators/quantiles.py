"""Quantiles with linear interpolation between closest ranks (position q × (n − 1)).

``exact_quantiles`` selects the values at the needed ranks without ever holding a whole
column in one task. It counts each (group, column) once; where a column has more values
than ``max_candidates`` per target rank, it narrows a value range around each target rank
with ``percentile_approx`` (whose rank error is bounded by n / accuracy) and counts how many
values fall below and inside the range, repeating until the range holds few values. Ties
on a range edge are settled by counting them. The final values are picked by ranking only
the rows inside the ranges (once per distinct range), so every window has a bounded size. Passes: one count, then
two per narrowing round (rarely more than one round), then one ranking pass.

``approx_quantiles`` is the one-pass sketch for profiling that can tolerate rank error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _long(df: DataFrame, columns: list[str], group_cols: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in columns])
    return (df.select(*group_cols, F.inline(cells))
              .filter(F.col("v").isNotNull() & ~F.isnan("v")))


@dataclass
class _Target:
    key: tuple
    rank: int
    lo: float | None = None
    hi: float | None = None
    lo_open: bool = False
    hi_open: bool = False
    below: int = 0
    inside: int = 0
    value: float | None = None


def _key_match(names: list[str], key: tuple) -> Column:
    cond = F.lit(True)
    for n, k in zip(names, key):
        cond = cond & (F.col(n).isNull() if k is None else (F.col(n) == F.lit(k)))
    return cond


def _in_range(t: _Target) -> Column:
    v = F.col("v")
    cond = F.lit(True)
    if t.lo is not None:
        cond = cond & ((v > F.lit(t.lo)) if t.lo_open else (v >= F.lit(t.lo)))
    if t.hi is not None:
        cond = cond & ((v < F.lit(t.hi)) if t.hi_open else (v <= F.lit(t.hi)))
    return cond


def _narrow(long: DataFrame, names: list[str], targets: list[_Target], accuracy: int) -> None:
    """One narrowing round for ``targets``: approximate bounds, then exact counts."""
    aggs = []
    for i, t in enumerate(targets):
        slack = t.inside / accuracy + 1
        p_lo = max(0.0, (t.rank - t.below - slack) / t.inside)
        p_hi = min(1.0, (t.rank - t.below + slack) / t.inside)
        inside = _key_match(names, t.key) & _in_range(t)
        aggs.append(F.percentile_approx(F.when(inside, F.col("v")), [p_lo, p_hi], accuracy).alias(f"b{i}"))
    bounds = long.agg(*aggs).first()
    news = []
    for i, t in enumerate(targets):
        lo, hi = bounds[f"b{i}"]
        news.append((lo, hi))
    counts = []
    for i, (t, (lo, hi)) in enumerate(zip(targets, news)):
        inside = _key_match(names, t.key) & _in_range(t)
        v = F.col("v")
        counts += [F.count_if(inside & (v < F.lit(lo))).alias(f"lt{i}"),
                   F.count_if(inside & (v == F.lit(lo))).alias(f"eqlo{i}"),
                   F.count_if(inside & (v >= F.lit(lo)) & (v <= F.lit(hi))).alias(f"in{i}"),
                   F.count_if(inside & (v == F.lit(hi))).alias(f"eqhi{i}")]
    c = long.agg(*counts).first()
    for i, (t, (lo, hi)) in enumerate(zip(targets, news)):
        below = t.below + c[f"lt{i}"]
        inside, eq_lo, eq_hi = c[f"in{i}"], c[f"eqlo{i}"], c[f"eqhi{i}"]
        if t.rank < below:
            # The approximate bounds lie above the target.
            t.hi, t.hi_open, t.inside = lo, True, below - t.below
        elif t.rank < below + eq_lo:
            t.value = lo
        elif t.rank >= below + inside:
            # The approximate bounds lie below the target.
            t.lo, t.lo_open, t.inside, t.below = hi, True, t.below + t.inside - below - inside, below + inside
        elif t.rank >= below + inside - eq_hi:
            t.value = hi
        else:
            # The target lies strictly between the two edges; drop the tied edge values.
            t.lo, t.hi, t.lo_open, t.hi_open = lo, hi, True, True
            t.below, t.inside = below + eq_lo, inside - eq_lo - eq_hi


def _select(long: DataFrame, names: list[str], targets: list[_Target]) -> None:
    """Rank the rows inside each open range once and pick every target rank in it."""
    ranges: dict[tuple, list[_Target]] = {}
    for t in targets:
        if t.value is None:
            ranges.setdefault((t.key, t.lo, t.hi, t.lo_open, t.hi_open, t.below), []).append(t)
    if not ranges:
        return
    groups = list(ranges.values())
    tags = F.array_compact(F.array(*[F.when(_key_match(names, g[0].key) & _in_range(g[0]), F.lit(i))
                                     for i, g in enumerate(groups)]))
    cand = long.select(F.explode(tags).alias("t"), "v")
    wanted = F.array(*[F.array(*[F.lit(t.rank - t.below + 1) for t in g]) for g in groups])
    w = Window.partitionBy("t").orderBy("v")
    picked = (cand.withColumn("rn", F.row_number().over(w))
                  .filter(F.array_contains(F.element_at(wanted, F.col("t") + 1), F.col("rn")))
                  .select("t", "rn", "v").collect())
    for row in picked:
        for t in groups[row["t"]]:
            if t.rank - t.below + 1 == row["rn"]:
                t.value = row["v"]


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    group_cols: list[str] | None = None, accuracy: int = 10_000,
                    max_candidates: int = 200_000) -> DataFrame:
    """Per group and column: ``n`` and one ``q<i>`` column per probability (exact).

    ``max_candidates`` bounds the rows ranked for one target rank (one window partition).
    """
    group_cols = group_cols or []
    names = [*group_cols, "column_name"]
    long = _long(df, columns, group_cols)
    counts = long.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    spark = df.sparkSession
    targets: dict[tuple, _Target] = {}
    for row in counts:
        key = tuple(row[n] for n in names)
        n = row["n"]
        for q in probs:
            pos = q * (n - 1)
            for r in {math.floor(pos), math.ceil(pos)}:
                targets.setdefault((key, r), _Target(key, r, inside=n))
    todo = list(targets.values())
    per_target = max(1, max_candidates)
    while True:
        wide = [t for t in todo if t.value is None and t.inside > per_target]
        if not wide:
            break
        _narrow(long, names, wide, accuracy)
    _select(long, names, todo)
    out = []
    for row in counts:
        key = tuple(row[n] for n in names)
        n = row["n"]
        qs = []
        for q in probs:
            pos = q * (n - 1)
            r_lo, r_hi = math.floor(pos), math.ceil(pos)
            lo, hi = targets[(key, r_lo)].value, targets[(key, r_hi)].value
            qs.append(lo if r_lo == r_hi else (r_hi - pos) * lo + (pos - r_lo) * hi)
        out.append((*key, n, *qs))
    schema = df.select(*group_cols).schema if group_cols else None
    fields = ([f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields] if schema else [])
    ddl = ", ".join(fields + ["column_name string", "n bigint"] + [f"q{i} double" for i in range(len(probs))])
    return spark.createDataFrame(out, ddl)


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = 10_000, group_cols: list[str] | None = None) -> DataFrame:
    """Per group and column: ``n`` and approximate quantiles whose rank error is at most
    n / ``accuracy``; each result is a value of the column."""
    group_cols = group_cols or []
    long = _long(df, columns, group_cols)
    agg = long.groupBy(*group_cols, "column_name").agg(
        F.count("v").alias("n"), F.percentile_approx("v", probs, accuracy).alias("qs"))
    return agg.select(*group_cols, "column_name", "n",
                      *[F.col("qs")[i].alias(f"q{i}") for i in range(len(probs))])


def medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Median of each column's non-null values (mean of the two middle values for an even
    count), computed exactly with bounded memory; plain numbers for use as literals."""
    if not columns:
        return {}
    q = exact_quantiles(df, columns, [0.5]).collect()
    found = {r["column_name"]: r["q0"] for r in q}
    return {c: found.get(c) for c in columns}
