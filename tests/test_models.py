"""Models recover planted signals, survive a save and load, and the registry keeps one active run."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from skytrace.models import clustering, isolation_forest, registry, scoring, velocity
from skytrace.models.store import COMPLETE, load_model, load_version, save_model
from skytrace.models.training_data import train_test_split
from skytrace.operators.features import impute_features, with_flight_features
from skytrace.plans import models as jobs

NOW = dt.datetime(2026, 5, 6, 12, 0, 0)


def planted_speed(spark, n=2000, seed=1):
    """Speed grows with altitude plus noise (made up for the test)."""
    rng = np.random.default_rng(seed)
    alt = rng.uniform(0, 12000, n)
    speed = 150 + 0.03 * alt + rng.normal(0, 40, n)
    rows = [(i, float(alt[i]), float(alt[i]), float(speed[i]), float(speed[i]), 0.0, 1, 5, True)
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, baro_altitude double, avg_altitude double, "
                                       "avg_velocity_kmh double, max_velocity_kmh double, "
                                       "avg_vertical_rate double, on_ground_count int, observation_count int, "
                                       "complete_velocity boolean")


def test_speed_model_recovers_planted_slope_and_round_trips(spark):
    rows = train_test_split(planted_speed(spark))
    fit = velocity.fit_velocity_model(rows, max_iter=40)
    assert fit.r2 is not None and fit.r2 > 0.8
    imp = dict(velocity.feature_importance(fit.model))
    assert abs(sum(imp.values()) - 1) < 1e-9 and imp["true_track"] == 0.0
    assert max(imp, key=imp.get) == "baro_altitude"
    root = tempfile.mkdtemp(prefix="models-")
    save_model(fit.model, root, "velocity_predictor")
    loaded = load_model(spark, root, "velocity_predictor")
    a = velocity.predict_velocity(fit.model, rows).orderBy("id").select("predicted_velocity").collect()
    b = velocity.predict_velocity(loaded, rows).orderBy("id").select("predicted_velocity").collect()
    assert a == b
    assert load_model(spark, root, "never_saved") is None


def test_trees_learn_from_groups_whose_number_is_bounded(spark):
    rows = planted_speed(spark, n=5000).withColumn("level", F.floor(F.col("baro_altitude") / 1000).cast("double"))
    folded = velocity.folded_rows(rows, ["level"])
    assert folded.count() == 12 * velocity.GROUPS and folded.agg(F.sum("weight")).first()[0] == 5000
    means = folded.agg(F.sum(F.col("weight") * F.col("avg_velocity_kmh")) / F.sum("weight")).first()[0]
    assert abs(means - rows.agg(F.avg("avg_velocity_kmh")).first()[0]) < 1e-6


def test_training_leaves_no_rows_in_the_cache(spark):
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit = velocity.fit_velocity_model(train_test_split(planted_speed(spark, n=300)), max_iter=3)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held
    assert fit.test_predictions.count() > 0 and not fit.model.stages[-1].getCacheNodeIds()


def test_staged_observations_take_medians_for_absent_features(spark):
    model = velocity.fit_velocity_model(train_test_split(planted_speed(spark, n=300)), max_iter=3).model
    staged = spark.createDataFrame([(1, 1000.0, 90.0, 0.0, 100.0), (2, None, float("nan"), None, None), (3, 3000.0, 10.0, 2.0, 50.0)],
                                   "id long, baro_altitude double, true_track double, vertical_rate double, velocity double")
    rows = {r["id"]: r for r in velocity.predict_observations(model, staged).collect()}
    assert tuple(rows[2])[:6] == (2, 2000.0, 50.0, 1.0, 0.0, None)
    assert rows[1]["avg_velocity_kmh"] == 360.0 and all(np.isfinite(r["predicted_velocity"]) for r in rows.values())


def test_too_few_rows_skip_the_speed_model(spark):
    rows = train_test_split(planted_speed(spark, n=99))
    fit = velocity.fit_velocity_model(rows)
    assert fit.model is None and fit.training_rows == 99


def blobs(spark, seed=3):
    """Three well separated groups (made up for the test)."""
    rng = np.random.default_rng(seed)
    centres = [(100, 1000, 0, 1), (500, 6000, 5, 10), (900, 11000, -5, 30)]
    rows = []
    for g, c in enumerate(centres):
        for j in range(200):
            v = np.array(c, dtype=float) + rng.normal(0, [10, 100, 0.5, 1])
            rows.append((g * 1000 + j, g, *map(float, v)))
    return spark.createDataFrame(rows, "id long, group int, avg_velocity_kmh double, avg_altitude double, "
                                       "avg_vertical_rate double, observation_count double")


FEATURES = ["avg_velocity_kmh", "avg_altitude", "avg_vertical_rate", "observation_count"]


def test_kmeans_recovers_planted_groups_and_numbers_by_speed(spark):
    df = blobs(spark)
    model = clustering.fit_cluster_model(df, FEATURES, k=3, starts=4, max_iter=100)
    got = model.transform(df).groupBy("group").agg(F.collect_set("cluster_id").alias("c")).collect()
    assert {r.group: r.c for r in got} == {0: [0], 1: [1], 2: [2]}
    root = tempfile.mkdtemp(prefix="models-")
    save_model(model, root, "flight_clusterer")
    loaded = load_model(spark, root, "flight_clusterer")
    a = model.transform(df).orderBy("id").select("cluster_id").collect()
    assert a == loaded.transform(df).orderBy("id").select("cluster_id").collect()
    labelled = model.transform(df)
    n, sil = clustering.silhouette(labelled, FEATURES)
    assert n == 600 and sil > 0.8
    k, dbi = clustering.davies_bouldin(labelled, FEATURES)
    assert k == 3 and 0 < dbi < 0.5


def test_nearest_centres_equal_a_search_of_all_distances():
    rng = np.random.default_rng(7)
    points, centres = rng.normal(size=(500, 4)), rng.normal(size=(6, 4))
    centres[4] = centres[2]
    far = ((points[:, None, :] - centres) ** 2).sum(axis=2)
    nearest, least = clustering.nearest_centres(points.T, centres)
    assert (nearest == far.argmin(axis=1)).all() and (least == far.min(axis=1)).all() and 4 not in nearest


def test_elbow_inertia_falls_and_stays_within_bounds(spark):
    df = blobs(spark)
    got = dict(clustering.cluster_elbow(df, FEATURES, [2, 3, 4], starts=3, max_iter=50))
    assert got[2] > got[3] >= got[4] >= 0
    assert got[3] <= 600 * 4


def test_isolation_forest_scores_planted_outliers_highest(spark):
    rng = np.random.default_rng(5)
    normal = rng.normal(0, 1, (500, 5))
    outliers = rng.normal(0, 1, (5, 5)) + 12
    data = np.vstack([normal, outliers])
    cols = ["avg_velocity_kmh", "avg_altitude", "avg_vertical_rate", "max_velocity_kmh", "max_altitude"]
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(data)],
                               "id long, " + ", ".join(f"{c} double" for c in cols))
    model = isolation_forest.fit_isolation_forest(df, cols, trees=50, seed=42)
    scored = isolation_forest.normalized_scores(model.transform(df))
    top = [r.id for r in scored.orderBy(F.col("anomaly_score").desc()).limit(5).collect()]
    assert set(top) == set(range(500, 505))
    lo, hi = scored.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert lo == 0.0 and hi == 1.0
    root = tempfile.mkdtemp(prefix="models-")
    save_model(model, root, "anomaly_detector")
    loaded = load_model(spark, root, "anomaly_detector")
    a = model.transform(df).orderBy("id").select("raw_score").collect()
    assert a == loaded.transform(df).orderBy("id").select("raw_score").collect()


def test_rows_walk_a_tree_together_as_they_do_one_by_one():
    rows = np.random.default_rng(9).normal(size=(300, 5))
    tree = isolation_forest.grow_tree(rows[:64], np.random.default_rng(1), 6)
    feature, threshold, left, right, size = tree

    def length(row, node=0, depth=0):
        if left[node] < 0:
            return depth + isolation_forest.average_path(size[node])
        return length(row, left[node] if row[feature[node]] < threshold[node] else right[node], depth + 1)

    assert np.allclose(isolation_forest.path_lengths(rows, *tree), [length(row) for row in rows], rtol=0, atol=1e-12)


def test_anomaly_training_scores_its_rows_without_a_search_for_their_range(spark, tiny, monkeypatch):
    store = tempfile.mkdtemp(prefix="store-")
    rows = jobs.training_set(spark, tiny).filter("complete_anomaly")
    ranged = isolation_forest.normalized_scores
    monkeypatch.setattr(isolation_forest, "normalized_scores", None)
    model, n, rate = jobs.train_anomaly(spark, tiny, store, trees=20)
    flagged = ranged(model.transform(rows)).where(F.col("anomaly_score") >= jobs.FLAG_THRESHOLD).count()
    assert n == rows.count() and abs(rate - 100 * flagged / n) < 1e-9


def test_average_path_constants():
    assert isolation_forest.average_path(1) == 0.0
    assert isolation_forest.average_path(2) == 1.0
    assert abs(isolation_forest.average_path(256) - 10.2448) < 1e-3


def test_registry_keeps_one_active_run_per_name(spark):
    path = tempfile.mkdtemp(prefix="registry-") + "/runs"
    registry.register_run(spark, path, "m", "T", 10, "r2", 0.5, "/a", NOW)
    registry.register_run(spark, path, "m", "T", 12, "r2", 0.6, "/a", NOW + dt.timedelta(hours=1))
    registry.register_run(spark, path, "n", "T", 12, "r2", None, "/b", NOW)
    runs = spark.read.parquet(path)
    assert runs.count() == 3
    active = registry.active_models(runs).filter("active").collect()
    assert sorted((r.model_name, r.version) for r in active) == [("m", "20260506_1300"), ("n", "20260506_1200")]


def test_second_training_adds_to_the_store_and_registry(spark, tiny):
    store = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        report = jobs.model_training(spark, tiny, "a", target=store).collect()
        assert [(r["model_name"], r["trained"]) for r in report] == [(jobs.ANOMALY, True)]
    runs = registry.registered_runs(spark, f"{store}/registry").orderBy("id").collect()
    assert len(runs) == 2 and len({r["artifact_path"] for r in runs}) == 2
    assert all(load_version(spark, r["artifact_path"]) is not None for r in runs)
    active = jobs.active_models(spark, tiny, store).where("active").collect()
    assert [r["id"] for r in active if r["model_name"] == jobs.ANOMALY] == [runs[1]["id"]]
    # A save that was cut off before its mark does not count.
    os.remove(f"{runs[1]['artifact_path'].removeprefix('file:')}/{COMPLETE}")
    assert load_model(spark, store, jobs.ANOMALY).uid == load_version(spark, runs[0]["artifact_path"]).uid


def test_features_fill_absent_columns_and_keep_existing_ones(spark):
    rows = spark.createDataFrame([(1, 100.0, 90.0, 2.0), (2, 50.0, None, None)], "id long, velocity double, true_track double, vertical_rate double")
    got = {r["id"]: r for r in with_flight_features(rows).collect()}
    assert (got[1]["avg_velocity_kmh"], got[1]["true_track"], got[1]["vertical_rate"]) == (360.0, 90.0, 2.0)
    assert (got[2]["on_ground_ratio"], got[2]["speed_delta"], got[2]["baro_altitude"]) == (0.0, 0.0, None)
    filled = {r["id"]: tuple(r)[1:] for r in impute_features(rows, ["true_track", "baro_altitude", "squawk_share"]).collect()}
    assert filled == {1: (90.0, 0.0, 0.0), 2: (90.0, 0.0, 0.0)}


def test_write_back_uses_the_oldest_scored_row(spark):
    ddl = "id long, icao24 string, last_updated timestamp, predicted_velocity double, anomaly_score double, cluster_id int"
    rollup = spark.createDataFrame([(1, "a", NOW, None, None, None), (2, "a", NOW + dt.timedelta(minutes=5), None, None, None),
                                    (3, "b", NOW, 1.0, 0.3, 2)], ddl)
    scores = spark.createDataFrame([(1, "a", NOW, 10.0, 0.2, 1), (2, "a", NOW + dt.timedelta(minutes=5), 20.0, 0.9, 4)], ddl)
    got = {r.id: (r.predicted_velocity, r.anomaly_score, r.cluster_id)
           for r in scoring.write_back_scores(rollup, scores).collect()}
    assert got == {1: (10.0, 0.2, 1), 2: (10.0, 0.2, 1), 3: (1.0, 0.3, 2)}
