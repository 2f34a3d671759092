"""k-means flight profiles with many seeded starts, and cluster quality measures.

All starts advance together: each Lloyd iteration is one distributed pass in which every
task assigns its points to the nearest centre of every start and emits per-(start,
cluster) sums. Only those sums (starts × k × features numbers) reach the driver, so a
run of 20 starts, or the 80 fits of an elbow curve, costs one scan per iteration
instead of one per fit.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.operators.features import complete, scale_stats, scaled_columns


def _points(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select("id", F.array(*[F.col(c).cast("double") for c in features]).alias("x"))


def _initial_centres(points: DataFrame, runs: list[tuple[int, int]], seed: int) -> list[np.ndarray]:
    """Start ``r`` uses the k points with the smallest seeded hash of their id."""
    hashes = F.array(*[F.xxhash64(F.col("id"), F.lit(seed), F.lit(r)) for r in range(len(runs))])
    ks = [k for k, _ in runs]

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, pd.DataFrame] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            h = np.stack(pdf["h"].to_numpy())
            for r, k in enumerate(ks):
                take = np.argsort(h[:, r], kind="stable")[:k]
                cand = pd.DataFrame({"run": r, "h": h[take, r], "id": pdf["id"].to_numpy()[take],
                                     "x": pdf["x"].to_numpy()[take]})
                prev = best.get(r)
                cand = cand if prev is None else pd.concat([prev, cand])
                best[r] = cand.sort_values(["h", "id"]).head(k)
        if best:
            yield pd.concat(best.values(), ignore_index=True)

    least = F.row_number().over(Window.partitionBy("run").orderBy("h", "id"))
    cands = (points.select("id", "x", hashes.alias("h"))
                   .mapInPandas(pick, "run int, h long, id long, x array<double>")
                   .withColumn("place", least).where(F.col("place") <= max(ks))
                   .toPandas())
    centres = []
    for r, k in enumerate(ks):
        c = cands[cands["run"] == r].sort_values(["h", "id"]).head(k)
        centres.append(np.stack(c["x"].to_numpy()))
    return centres


def nearest_centres(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre and squared distance to it for points given as one row per feature; ties go to the first."""
    nearest, least = np.zeros(x.shape[1], np.int64), np.full(x.shape[1], np.inf)
    for j, centre in enumerate(centres):
        far = ((x - centre[:, None]) ** 2).sum(axis=0)
        nearest[far < least] = j
        least = np.minimum(least, far)
    return nearest, least


def _assign_sums(points: DataFrame, centres: list[np.ndarray]) -> dict[int, tuple]:
    """One pass: per run, the sum, count and cost of the points nearest each centre."""
    sizes = [len(c) for c in centres]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = [None] * len(centres)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.ascontiguousarray(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T)
            for r, c in enumerate(centres):
                a, cost = nearest_centres(x, c)
                sums = np.stack([np.bincount(a, weights=values, minlength=len(c)) for values in x], axis=1)
                counts = np.bincount(a, minlength=len(c)).astype(np.int64)
                csum = np.bincount(a, weights=cost, minlength=len(c))
                if acc[r] is None:
                    acc[r] = [sums, counts, csum]
                else:
                    acc[r][0] += sums
                    acc[r][1] += counts
                    acc[r][2] += csum
        rows = []
        for r, a in enumerate(acc):
            if a is None:
                continue
            for j in range(sizes[r]):
                rows.append((r, j, int(a[1][j]), a[0][j].tolist(), float(a[2][j])))
        if rows:
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                                             ["run", "cluster", "n", "s", "cost"])

    parts = points.select("x").mapInArrow(step, "run int, cluster int, n long, s array<double>, cost double")
    # Combine the per-task partials in Spark; the result has one row per (run, cluster).
    dim = len(centres[0][0]) if centres and len(centres[0]) else 0
    total = (parts.groupBy("run", "cluster")
                  .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"),
                       *[F.sum(F.col("s")[i]).alias(f"s{i}") for i in range(dim)])
                  .toPandas())
    out = {}
    for r, c in enumerate(centres):
        t = total[total["run"] == r].set_index("cluster")
        sums = np.zeros_like(c)
        n = np.zeros(len(c), dtype=np.int64)
        cost = 0.0
        for j in t.index:
            sums[j] = [t.loc[j, f"s{i}"] for i in range(dim)]
            n[j] = t.loc[j, "n"]
            cost += float(t.loc[j, "cost"])
        out[r] = (sums, n, cost)
    return out


def multi_start_kmeans(points: DataFrame, runs: list[tuple[int, int]], seed: int = 42,
                       max_iter: int = 300, tol: float = 1e-4) -> list[tuple[np.ndarray, float]]:
    """Lloyd's algorithm for every (k, start) in ``runs`` at once.

    Returns, per run, the final centres (the means of their points; an empty cluster keeps
    its centre) and the within-cluster sum of squares of the last assignment.
    """
    centres = _initial_centres(points, runs, seed)
    cost = [float("inf")] * len(runs)
    active = list(range(len(runs)))
    for _ in range(max_iter):
        res = _assign_sums(points, [centres[r] for r in active])
        still = []
        for i, r in enumerate(active):
            sums, n, c = res[i]
            new = centres[r].copy()
            nz = n > 0
            new[nz] = sums[nz] / n[nz][:, None]
            shift = float(np.sqrt(((new - centres[r]) ** 2).sum(axis=1)).max()) if len(new) else 0.0
            centres[r] = new
            cost[r] = c
            if shift > tol:
                still.append(r)
        active = still
        if not active:
            break
    return [(centres[r], cost[r]) for r in range(len(runs))]


class FlightClusterModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Nearest-centre assignment in standardised feature space.

    Holds the feature names, their training means and population deviations and the
    centres; ``transform`` is pure column arithmetic (no Python in the scoring path).
    Ties go to the lower cluster id.
    """

    featureCols = Param(Params._dummy(), "featureCols", "feature column names",
                        TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations", TypeConverters.toListFloat)
    centers = Param(Params._dummy(), "centers", "centres, row-major k x d", TypeConverters.toListFloat)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", TypeConverters.toString)

    def __init__(self, featureCols=None, means=None, stds=None, centers=None,
                 predictionCol="cluster_id"):
        super().__init__()
        self._setDefault(predictionCol="cluster_id")
        values = dict(featureCols=featureCols, means=means, stds=stds, centers=centers,
                      predictionCol=predictionCol)
        self._set(**{k: v for k, v in values.items() if v is not None})

    def centre_matrix(self) -> np.ndarray:
        d = len(self.getOrDefault(self.featureCols))
        return np.array(self.getOrDefault(self.centers), dtype=float).reshape(-1, d)

    def scaled(self) -> list[Column]:
        cols = []
        for c, m, s in zip(self.getOrDefault(self.featureCols), self.getOrDefault(self.means),
                           self.getOrDefault(self.stds)):
            centred = F.col(c).cast("double") - F.lit(m)
            cols.append(centred / F.lit(s) if s > 0 else centred)
        return cols

    def distance_columns(self) -> list[Column]:
        z = self.scaled()
        dists = []
        for centre in self.centre_matrix():
            acc = None
            for zi, ci in zip(z, centre):
                term = (zi - F.lit(float(ci))) * (zi - F.lit(float(ci)))
                acc = term if acc is None else acc + term
            dists.append(acc)
        return dists

    def _transform(self, df: DataFrame) -> DataFrame:
        dists = self.distance_columns()
        best = F.least(*dists) if len(dists) > 1 else dists[0]
        label = F.lit(len(dists) - 1)
        for j in range(len(dists) - 2, -1, -1):
            label = F.when(dists[j] == best, F.lit(j)).otherwise(label)
        return df.withColumn(self.getOrDefault(self.predictionCol), label.cast("int"))

    def with_distance(self, df: DataFrame, name: str = "sq_distance") -> DataFrame:
        dists = self.distance_columns()
        return df.withColumn(name, F.least(*dists) if len(dists) > 1 else dists[0])


def fit_cluster_model(rows: DataFrame, features: list[str], k: int = 6, starts: int = 20,
                      seed: int = 42, max_iter: int = 300) -> FlightClusterModel:
    """Standardise complete rows, run ``starts`` seeded k-means starts and keep the one
    with the lowest within-cluster sum of squares; clusters are numbered by ascending
    centre of the first feature, then the second. A start ends when its centres stand
    still, so each centre is the mean of its points."""
    pts_rows = complete(rows, features)
    stats = scale_stats(pts_rows, features)
    scaled = pts_rows.select("id", *[c.alias(n) for n, c in scaled_columns(stats).items()])
    points = _points(scaled, features).persist()
    fits = multi_start_kmeans(points, [(k, s) for s in range(starts)], seed, max_iter, tol=1e-9)
    points.unpersist()
    centres, _ = min(fits, key=lambda f: f[1])
    order = np.lexsort((centres[:, 1], centres[:, 0])) if centres.shape[1] > 1 else np.argsort(centres[:, 0])
    centres = centres[order]
    return FlightClusterModel(featureCols=features, means=[stats[c][0] for c in features],
                              stds=[stats[c][1] for c in features],
                              centers=[float(v) for v in centres.ravel()])


def cluster_elbow(rows: DataFrame, features: list[str], ks: list[int], starts: int = 10,
                  seed: int = 42, max_iter: int = 300) -> list[tuple[int, float]]:
    """Best-of-``starts`` within-cluster sum of squares for each k (all fits in one loop);
    the reported inertia is recomputed exactly for the best centres of each k."""
    pts_rows = complete(rows, features)
    stats = scale_stats(pts_rows, features)
    scaled = pts_rows.select("id", *[c.alias(n) for n, c in scaled_columns(stats).items()])
    points = _points(scaled, features).persist()
    runs = [(k, s) for k in ks for s in range(starts)]
    fits = multi_start_kmeans(points, runs, seed, max_iter)
    best = []
    for k in ks:
        idx = [i for i, (kk, _) in enumerate(runs) if kk == k]
        best.append(min((fits[i] for i in idx), key=lambda f: f[1])[0])
    final = _assign_sums(points, best)
    points.unpersist()
    return [(k, float(final[i][2])) for i, k in enumerate(ks)]


def standardised_labelled(rollup: DataFrame, features: list[str], label: str = "cluster_id") -> DataFrame:
    """Rows with a label and all features, standardised over those rows."""
    rows = complete(rollup.filter(F.col(label).isNotNull()), features)
    stats = scale_stats(rows, features)
    return rows.select("id", F.col(label).alias("label"),
                       *[c.alias(n) for n, c in scaled_columns(stats).items()])


def davies_bouldin(rollup: DataFrame, features: list[str], label: str = "cluster_id") -> tuple[int, float]:
    """Davies–Bouldin index of stored labels in standardised space.

    Points meet their own centroid in a join. One row per cluster reaches the driver, which
    compares the clusters with each other.
    """
    pts = standardised_labelled(rollup, features, label)
    cents = pts.groupBy("label").agg(*[F.avg(c).alias(f"mean_{c}") for c in features])
    dist = F.sqrt(sum((F.col(c) - F.col(f"mean_{c}")) ** 2 for c in features))
    clusters = (pts.join(cents, "label").groupBy("label")
                   .agg(F.avg(dist).alias("spread"), *[F.first(f"mean_{c}").alias(c) for c in features])
                   .orderBy("label").toPandas())
    k = len(clusters)
    if k < 2:
        return k, 0.0
    c, s = clusters[features].to_numpy(), clusters["spread"].to_numpy()
    worst = []
    for i in range(k):
        apart = np.delete(np.sqrt(((c - c[i]) ** 2).sum(axis=1)), i)
        worst.append((np.delete(s + s[i], i) / apart).max())
    return k, float(np.mean(worst))


def silhouette(rollup: DataFrame, features: list[str], label: str = "cluster_id",
               sample_size: int = 2000, seed: int = 42) -> tuple[int, float]:
    """Mean Euclidean silhouette of stored labels, estimated on a seeded sample of points.

    For each sampled point, the mean distance to every cluster is exact: the sample
    (bounded by ``sample_size``) is shipped to every task, each task adds up distances
    from its points to the sampled points per cluster, and Spark sums those partials.
    The work is linear in the number of points.
    """
    pts = standardised_labelled(rollup, features, label).persist()
    n = pts.count()
    if n == 0:
        pts.unpersist()
        return 0, 0.0
    sample = (pts.orderBy(F.xxhash64(F.col("id"), F.lit(seed)), "id").limit(sample_size)
                 .toPandas())
    sx = sample[features].to_numpy(dtype=float)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.sort_values("label")
            x = pdf[features].to_numpy(dtype=float)
            labels, starts, counts = np.unique(pdf["label"].to_numpy(), return_index=True, return_counts=True)
            for at in range(0, len(sx), 64):
                some = sx[at:at + 64]
                # One feature at a time: summing over a short last axis is several times slower.
                d = np.sqrt(sum((some[:, i, None] - x[:, i]) ** 2 for i in range(x.shape[1])))
                yield pd.DataFrame({"i": np.repeat(np.arange(at, at + len(some)), len(labels)),
                                    "label": np.tile(labels, len(some)), "n": np.tile(counts, len(some)),
                                    "far": np.add.reduceat(d, starts, axis=1).ravel()})

    kind = pts.schema["label"].dataType.simpleString()
    own = pts.sparkSession.createDataFrame([*enumerate(sample["label"].tolist())], f"i int, own {kind}")
    mine = F.col("label") == F.col("own")
    nearness = (pts.select("label", *features).mapInPandas(partial, f"i int, label {kind}, n long, far double")
                   .groupBy("i", "label").agg(F.sum("n").alias("n"), F.sum("far").alias("far"))
                   .join(own, "i").groupBy("i")
                   .agg(F.max(F.when(mine & (F.col("n") > 1), F.col("far") / (F.col("n") - 1))).alias("a"),
                        F.min(F.when(~mine, F.col("far") / F.col("n"))).alias("b")))
    # Alone in its cluster, or with no other cluster, a point scores zero.
    score = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.when(F.col("b").isNotNull(), F.greatest("a", "b"))), F.lit(0.0))
    mean = nearness.agg(F.avg(score)).first()[0]
    pts.unpersist()
    return n, float(mean)
