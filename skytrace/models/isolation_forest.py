"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting: each tree draws ψ = min(256, n) rows without replacement, chosen as the rows
with the smallest seeded hash of (id, tree). Rows are first thinned to those whose hash
falls under a threshold a few times ψ / n, so the table is never copied once per tree;
each tree's candidates are then ranked in a window bounded by that threshold, and the
trees are grown in ``applyInPandas`` (one small group of ψ rows per tree). The forest,
at most trees × (2ψ − 1) nodes, is held by the model and shipped to tasks with the
scoring function, which walks all trees for a whole Arrow batch at once.

Scores: s = 2^(−E[h] / c(ψ)) with h the path length plus c(leaf size),
c(n) = 2(ln(n − 1) + γ) − 2(n − 1)/n, c(2) = 1, c(1) = 0. Higher is more anomalous.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.operators.features import complete, scale_stats, scaled_columns

EULER_GAMMA = 0.5772156649
_PRIME = 1_000_000_007


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _average_path_vec(n: np.ndarray) -> np.ndarray:
    out = np.zeros_like(n, dtype=float)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1) + EULER_GAMMA) - 2.0 * (nb - 1) / nb
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One isolation tree as flat node arrays (feature, threshold, left, right, size)."""
    feature, threshold, left, right, size = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        idx = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(float(len(rows)))
        if depth >= max_depth or len(rows) <= 1:
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return idx
        q = int(rng.choice(usable))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = rows[:, q] < p
        feature[idx] = q
        threshold[idx] = p
        left[idx] = node(rows[go_left], depth + 1)
        right[idx] = node(rows[~go_left], depth + 1)
        return idx

    node(x, 0)
    return feature, threshold, left, right, size


def path_lengths(x: np.ndarray, feature, threshold, left, right, size) -> np.ndarray:
    """Path length of every row of ``x`` in one tree, vectorised over rows."""
    feature = np.asarray(feature)
    threshold = np.asarray(threshold)
    left = np.asarray(left)
    right = np.asarray(right)
    size = np.asarray(size)
    here, inner = np.arange(len(left)), left >= 0
    # Leaves lead to themselves, so all rows walk on together until the deepest leaf is reached.
    following = np.column_stack([np.where(inner, right, here), np.where(inner, left, here)]).ravel()
    feature = np.where(inner, feature, 0)
    depth, level = np.zeros(len(left)), np.zeros(1, np.int64)
    node, values, start = np.zeros(len(x), np.int64), np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    while (level := level[inner[level]]).size:
        go_left = values.take(start + feature.take(node)) < threshold.take(node)
        node = following.take(2 * node + go_left)
        below = np.concatenate([left[level], right[level]])
        depth[below] = depth[level[0]] + 1
        level = below
    return (depth + _average_path_vec(size)).take(node)


class IsolationForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest with its feature scaling and the raw score range of its training rows.

    ``transform`` adds ``raw_score``; ``normalized_score`` rescales with the stored range and
    clamps to [0, 1] (for scoring new rows one at a time or in a stream).
    """

    featureCols = Param(Params._dummy(), "featureCols", "feature names", TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations", TypeConverters.toListFloat)
    sampleSize = Param(Params._dummy(), "sampleSize", "rows per tree", TypeConverters.toInt)
    treeOffsets = Param(Params._dummy(), "treeOffsets", "first node of each tree", TypeConverters.toListInt)
    nodeFeature = Param(Params._dummy(), "nodeFeature", "split feature, -1 for a leaf", TypeConverters.toListInt)
    nodeThreshold = Param(Params._dummy(), "nodeThreshold", "split value", TypeConverters.toListFloat)
    nodeLeft = Param(Params._dummy(), "nodeLeft", "left child (tree-local)", TypeConverters.toListInt)
    nodeRight = Param(Params._dummy(), "nodeRight", "right child (tree-local)", TypeConverters.toListInt)
    nodeSize = Param(Params._dummy(), "nodeSize", "rows reaching the node", TypeConverters.toListFloat)
    rawMin = Param(Params._dummy(), "rawMin", "least raw training score", TypeConverters.toFloat)
    rawMax = Param(Params._dummy(), "rawMax", "greatest raw training score", TypeConverters.toFloat)

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def trees(self):
        offsets = list(self.getOrDefault(self.treeOffsets))
        arrays = [np.asarray(self.getOrDefault(p)) for p in
                  (self.nodeFeature, self.nodeThreshold, self.nodeLeft, self.nodeRight, self.nodeSize)]
        ends = offsets[1:] + [len(arrays[0])]
        return [tuple(a[s:e] for a in arrays) for s, e in zip(offsets, ends)]

    def raw_score_column(self):
        trees = self.trees()
        c_psi = average_path(self.getOrDefault(self.sampleSize))
        means = np.asarray(self.getOrDefault(self.means))
        stds = np.asarray(self.getOrDefault(self.stds))
        scale = np.where(stds > 0, stds, 1.0)
        names = list(self.getOrDefault(self.featureCols))

        @F.pandas_udf("double")
        def score(*cols: pd.Series) -> pd.Series:
            x = (np.column_stack([c.to_numpy(dtype=float) for c in cols]) - means) / scale
            total = np.zeros(len(x))
            for t in trees:
                total += path_lengths(x, *t)
            mean_path = total / len(trees)
            return pd.Series(np.power(2.0, -mean_path / c_psi) if c_psi > 0 else np.ones(len(x)))

        return score(*[F.col(c).cast("double") for c in names])

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("raw_score", self.raw_score_column())

    def normalized_score(self, raw: str = "raw_score"):
        lo, hi = self.getOrDefault(self.rawMin), self.getOrDefault(self.rawMax)
        if hi <= lo:
            return F.lit(0.0)
        return F.least(F.greatest((F.col(raw) - F.lit(lo)) / F.lit(hi - lo), F.lit(0.0)), F.lit(1.0))


def _tree_samples(scaled: DataFrame, n: int, psi: int, trees: int, seed: int,
                  factor: float) -> DataFrame:
    """(tree, rank, features) with exactly ψ rows per tree when n ≥ ψ."""
    def key(t):
        return F.abs(F.xxhash64(F.col("id"), F.lit(seed), t) % F.lit(_PRIME))

    every = F.sequence(F.lit(0), F.lit(trees - 1))
    if n <= psi:
        cand = scaled.select(F.explode(every).alias("tree"), "*")
    else:
        limit = int(min(1.0, factor * psi / n) * _PRIME)
        picked = F.filter(every, lambda t: key(t) < F.lit(limit))
        cand = scaled.select(F.explode(picked).alias("tree"), "*")
    # The kept rows are the ψ smallest keys, so they do not depend on the thinning factor.
    ranked = cand.withColumn("h", key(F.col("tree")))
    w = Window.partitionBy("tree").orderBy("h", "id")
    return ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= psi)


def fit_isolation_forest(rows: DataFrame, features: list[str], trees: int = 200,
                         sample_size: int = 256, seed: int = 42) -> IsolationForestModel | None:
    """Fit on complete rows (standardised with population std); ``None`` without rows."""
    pts = complete(rows, features)
    stats = scale_stats(pts, features)
    scaled = pts.select("id", *[c.alias(n) for n, c in scaled_columns(stats).items()]).persist()
    n = scaled.count()
    if n == 0:
        scaled.unpersist()
        return None
    psi = min(sample_size, n)
    depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    factor = 3.0
    while True:
        samples = _tree_samples(scaled, n, psi, trees, seed, factor).persist()
        short = samples.groupBy("tree").count().filter(F.col("count") < psi).count()
        present = samples.select("tree").distinct().count()
        if short == 0 and present == trees:
            break
        samples.unpersist()
        factor *= 2

    def grow(key, pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(key[0])
        pdf = pdf.sort_values("rank")
        rng = np.random.default_rng([seed, tree])
        f, t, l, r, s = grow_tree(pdf[features].to_numpy(dtype=float), rng, depth)
        return pd.DataFrame({"tree": tree, "node": np.arange(len(f)), "feature": f, "threshold": t,
                             "left": l, "right": r, "size": s})

    nodes = (samples.groupBy("tree")
                    .applyInPandas(grow, "tree int, node int, feature int, threshold double, "
                                         "left int, right int, size double")
                    .toPandas().sort_values(["tree", "node"]))
    samples.unpersist()
    offsets = nodes.groupby("tree").size().cumsum().shift(fill_value=0).tolist()
    model = IsolationForestModel(
        featureCols=features, means=[stats[c][0] for c in features],
        stds=[stats[c][1] for c in features], sampleSize=psi, treeOffsets=[int(o) for o in offsets],
        nodeFeature=nodes["feature"].astype(int).tolist(), nodeThreshold=nodes["threshold"].tolist(),
        nodeLeft=nodes["left"].astype(int).tolist(), nodeRight=nodes["right"].astype(int).tolist(),
        nodeSize=nodes["size"].tolist(), rawMin=0.0, rawMax=0.0)
    raw = model.transform(pts.select(*features))
    lo, hi = raw.agg(F.min("raw_score"), F.max("raw_score")).first()
    scaled.unpersist()
    model._set(rawMin=float(lo), rawMax=float(hi))
    return model


def normalized_scores(scored: DataFrame, raw: str = "raw_score", out: str = "anomaly_score") -> DataFrame:
    """Min-max rescaling of raw scores over the rows given; all 0 when they are all equal."""
    lo, hi = scored.agg(F.min(raw), F.max(raw)).first()
    if lo is None or hi == lo:
        return scored.withColumn(out, F.lit(0.0))
    return scored.withColumn(out, (F.col(raw) - F.lit(float(lo))) / F.lit(float(hi - lo)))
