"""Model jobs: training set, training, evaluation, scoring, the model store and registry.

Models trained on a folder's rollup are kept in a model store under the shared
checkpoint folder; jobs that apply a model load it from there and train it first only
when it is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.models import clustering, isolation_forest, registry, scoring, velocity
from skytrace.models.store import load_model, model_path, save_model
from skytrace.models.training_data import train_test_split as split_rows
from skytrace.models.training_data import training_set as training_rows
from skytrace.plans.common import model_root, table
from skytrace.schemas import ANOMALY_FEATURES, CLUSTER_FEATURES

VELOCITY = "velocity_predictor"
CLUSTERER = "flight_clusterer"
ANOMALY = "anomaly_detector"
MIN_ROWS = 100
FLAG_THRESHOLD = 0.7


def training_set(spark: SparkSession, data_dir: str, as_of=None, days: float = 7) -> DataFrame:
    return training_rows(table(spark, data_dir, "flight_rollup"), as_of, days)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42,
                     test_fraction: float = 0.2) -> DataFrame:
    rows = training_set(spark, data_dir).filter("complete_velocity")
    return split_rows(rows, seed, test_fraction).select("id", "split")


def _registry_path(root: str) -> str:
    return f"{root}/registry"


# Training --------------------------------------------------------------------------------

def train_velocity(spark: SparkSession, data_dir: str, root: str, **params):
    rows = split_rows(training_set(spark, data_dir).filter("complete_velocity"))
    fit = velocity.fit_velocity_model(rows, **params)
    if fit.model is not None:
        path = save_model(fit.model, root, VELOCITY)
        registry.register_run(spark, _registry_path(root), VELOCITY, "GBTRegressor",
                              fit.training_rows, "r2", fit.r2, path)
    return fit


def _cluster_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(spark, data_dir).filter("complete_cluster")


def train_clusterer(spark: SparkSession, data_dir: str, root: str, k: int = 6, starts: int = 20,
                    max_iter: int = 300):
    rows = _cluster_rows(spark, data_dir).persist()
    n = rows.count()
    if n < MIN_ROWS:
        rows.unpersist()
        return None, n, None
    model = clustering.fit_cluster_model(rows, CLUSTER_FEATURES, k, starts, max_iter=max_iter)
    labelled = model.transform(rows)
    _, sil = clustering.silhouette(labelled, CLUSTER_FEATURES)
    rows.unpersist()
    path = save_model(model, root, CLUSTERER)
    registry.register_run(spark, _registry_path(root), CLUSTERER, "KMeans", n, "silhouette", sil, path)
    return model, n, sil


def _anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(spark, data_dir).filter("complete_anomaly")


def train_anomaly(spark: SparkSession, data_dir: str, root: str, trees: int = 200, seed: int = 42):
    rows = _anomaly_rows(spark, data_dir).persist()
    n = rows.count()
    if n < MIN_ROWS:
        rows.unpersist()
        return None, n, None
    model = isolation_forest.fit_isolation_forest(rows, ANOMALY_FEATURES, trees=trees, seed=seed)
    # These are the rows that the model's score range was taken from.
    scored = model.transform(rows).withColumn("anomaly_score", model.normalized_score())
    rate = scored.agg(F.avg(F.when(F.col("anomaly_score") >= FLAG_THRESHOLD, 100.0).otherwise(0.0))).first()[0]
    rows.unpersist()
    path = save_model(model, root, ANOMALY)
    registry.register_run(spark, _registry_path(root), ANOMALY, "IsolationForest", n,
                          "anomaly_rate_pct", rate, path)
    return model, n, rate


def stored_or_trained(spark: SparkSession, data_dir: str, name: str):
    """The stored model for this folder, trained and stored first when missing."""
    root = model_root(spark, data_dir)
    model = load_model(spark, root, name)
    if model is not None:
        return model
    if name == VELOCITY:
        return train_velocity(spark, data_dir, root).model
    if name == CLUSTERER:
        return train_clusterer(spark, data_dir, root)[0]
    return train_anomaly(spark, data_dir, root)[0]


# Speed model -------------------------------------------------------------------------------

def velocity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the speed model (trained and registered when not stored)."""
    model = stored_or_trained(spark, data_dir, VELOCITY)
    rows = split_rows(training_set(spark, data_dir).filter("complete_velocity"))
    if model is None:
        return rows.select("id", F.lit(0.0).alias("actual"), F.lit(0.0).alias("prediction")).limit(0)
    test = velocity.with_flight_features(rows.filter(F.col("split") == "test"))
    return model.transform(test).select("id", F.col("avg_velocity_kmh").alias("actual"), "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model = stored_or_trained(spark, data_dir, VELOCITY)
    pairs = velocity.feature_importance(model) if model is not None else []
    return spark.createDataFrame(pairs, "feature string, importance double").orderBy("importance", "feature")


def predict_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored speed model applied to every rollup row; fails when no model is stored."""
    model = load_model(spark, model_root(spark, data_dir), VELOCITY)
    if model is None:
        raise FileNotFoundError("no stored speed model; train it with velocity_model first")
    rows = table(spark, data_dir, "flight_rollup")
    return velocity.predict_velocity(model, rows).select(
        "id", F.col("predicted_velocity").alias("prediction"))


def predict_velocity_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """``predict_velocity`` after making sure a model is stored for this folder."""
    stored_or_trained(spark, data_dir, VELOCITY)
    return predict_velocity(spark, data_dir)


def predict_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of every staged observation by the stored speed model (trained when not stored)."""
    model = stored_or_trained(spark, data_dir, VELOCITY)
    if model is None:
        raise FileNotFoundError("no stored speed model, and too few rollup rows to train one")
    return velocity.predict_observations(model, table(spark, data_dir, "staged_observations"))


# Clustering --------------------------------------------------------------------------------

def _clustered(spark: SparkSession, data_dir: str):
    model = stored_or_trained(spark, data_dir, CLUSTERER)
    rows = _cluster_rows(spark, data_dir)
    return model, rows


def cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every complete training row with the run's total within-cluster sum of squares."""
    model, rows = _clustered(spark, data_dir)
    if model is None:
        return rows.select("id", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("inertia")).limit(0)
    assigned = model.with_distance(model.transform(rows))
    inertia = assigned.agg(F.sum("sq_distance")).first()[0] or 0.0
    return assigned.select("id", "cluster_id", F.lit(float(inertia)).alias("inertia"))


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = _clustered(spark, data_dir)
    if model is None:
        return rows.select(F.lit(0).alias("cluster_id")).limit(0)
    return (model.transform(rows).groupBy("cluster_id")
                 .agg(F.count(F.lit(1)).alias("size"),
                      *[F.avg(F.col(c).cast("double")).alias(c) for c in CLUSTER_FEATURES])
                 .orderBy("cluster_id"))


def cluster_elbow(spark: SparkSession, data_dir: str, ks: list[int] | None = None,
                  starts: int = 10) -> DataFrame:
    rows = _cluster_rows(spark, data_dir).persist()
    result = clustering.cluster_elbow(rows, CLUSTER_FEATURES, ks or list(range(2, 10)), starts)
    rows.unpersist()
    return spark.createDataFrame(result, "k int, inertia double")


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    n, s = clustering.silhouette(table(spark, data_dir, "flight_rollup"), CLUSTER_FEATURES)
    return spark.createDataFrame([(n, s)], "points bigint, silhouette double")


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    k, idx = clustering.davies_bouldin(table(spark, data_dir, "flight_rollup"), CLUSTER_FEATURES)
    return spark.createDataFrame([(k, idx)], "clusters bigint, index double")


# Anomalies ---------------------------------------------------------------------------------

def anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised isolation-forest score of every complete training row."""
    model = stored_or_trained(spark, data_dir, ANOMALY)
    rows = _anomaly_rows(spark, data_dir)
    if model is None:
        return rows.select("id", F.lit(0.0).alias("anomaly_score")).limit(0)
    return isolation_forest.normalized_scores(model.transform(rows)).select("id", "anomaly_score")


# Scoring and write-back ---------------------------------------------------------------------

def _stored_models(spark: SparkSession, data_dir: str):
    return [stored_or_trained(spark, data_dir, n) for n in (VELOCITY, CLUSTERER, ANOMALY)]


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three stored models applied to every training row; empty if any is missing."""
    v, c, a = _stored_models(spark, data_dir)
    rows = training_set(spark, data_dir)
    if v is None or c is None or a is None:
        return rows.select("id", "icao24", "last_updated", F.lit(0.0).alias("predicted_velocity"),
                           F.lit(0).alias("cluster_id"), F.lit(0.0).alias("anomaly_score")).limit(0)
    scored = scoring.score_rows(rows, v, c, a)
    return scored.select("id", "icao24", "last_updated", "predicted_velocity", "cluster_id",
                         "anomaly_score")


def write_back(spark: SparkSession, data_dir: str, scores: DataFrame, out: str) -> DataFrame:
    """Merge scores onto the rollup and store the updated rollup at ``out``, a new folder."""
    merged = scoring.write_back_scores(table(spark, data_dir, "flight_rollup"), scores)
    merged.write.parquet(out)
    return spark.read.parquet(out)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three models for this folder, load each back by name (and one name that was
    never saved), and report what loading gave and how many rows the loaded model scored."""
    root = model_root(spark, data_dir)
    _stored_models(spark, data_dir)
    rows = training_set(spark, data_dir)
    out = []
    for name in (VELOCITY, CLUSTERER, ANOMALY, "missing_model"):
        m = load_model(spark, root, name)
        if m is None:
            out.append((name, False, None, None, 0))
            continue
        if name == VELOCITY:
            n = velocity.predict_velocity(m, rows).count()
        elif name == CLUSTERER:
            n = m.transform(rows.filter("complete_cluster")).count()
        else:
            n = m.transform(rows.filter("complete_anomaly")).count()
        out.append((name, True, type(m).__name__, model_path(root, name), int(n)))
    return spark.createDataFrame(out, "model_name string, found boolean, model_class string, "
                                      "artifact_path string, rows_scored bigint")


def model_training(spark: SparkSession, data_dir: str, model: str = "all", target: str | None = None) -> DataFrame:
    """Train the chosen models (v, c, a or all) on the training set, store and register
    each one that has enough rows, and for ``all`` score every training row and write the
    results back onto the rollup. Short data skips a model; nothing is invented.

    Models, registry and scored rollups go to ``target``, a lasting folder; without it, to the
    store that the scoring jobs load from. Each run adds a version and a registry row per model
    and leaves earlier ones as they are."""
    root = target or model_root(spark, data_dir)
    chosen = ["v", "c", "a"] if model == "all" else [model]
    report = []
    models = {}
    if "v" in chosen:
        fit = train_velocity(spark, data_dir, root)
        models[VELOCITY] = fit.model
        report.append((VELOCITY, fit.training_rows, fit.model is not None, "r2", fit.r2))
    if "c" in chosen:
        m, n, sil = train_clusterer(spark, data_dir, root)
        models[CLUSTERER] = m
        report.append((CLUSTERER, n, m is not None, "silhouette", sil))
    if "a" in chosen:
        m, n, rate = train_anomaly(spark, data_dir, root)
        models[ANOMALY] = m
        report.append((ANOMALY, n, m is not None, "anomaly_rate_pct", rate))
    if model == "all" and all(models.get(n) is not None for n in (VELOCITY, CLUSTERER, ANOMALY)):
        rows = training_set(spark, data_dir)
        scores = scoring.score_rows(rows, models[VELOCITY], models[CLUSTERER], models[ANOMALY])
        write_back(spark, data_dir, scores.select("id", "icao24", "last_updated",
                                                  *scoring.SCORE_COLUMNS), f"{root}/rollup_scored/{uuid.uuid4().hex}")
    report = [(n, int(r), bool(t), m, None if v is None else float(v)) for n, r, t, m, v in report]
    return spark.createDataFrame(report, "model_name string, training_rows bigint, trained boolean, "
                                         "metric_name string, metric_value double")


# Registry ----------------------------------------------------------------------------------

def _model_runs(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    """The folder's run history, with the runs that ``model_training`` registered in ``store``."""
    runs = table(spark, data_dir, "model_runs")
    return runs if store is None else runs.unionByName(registry.registered_runs(spark, _registry_path(store)))


def active_models(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return registry.active_models(_model_runs(spark, data_dir, store))


def model_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    return registry.model_summary(_model_runs(spark, data_dir, store))
