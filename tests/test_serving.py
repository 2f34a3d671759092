"""Serving and profiling operators on small built rollup and staging rows."""

import datetime as dt

from pyspark.sql import functions as F

from skytrace.operators import profiling, serving
from skytrace.operators.features import impute_features, standard_scale

NOW = dt.datetime(2026, 5, 6, 12, 0, 0)

ROLLUP_DDL = ("id long, batch_id long, icao24 string, callsign string, origin_country string, "
              "longitude double, latitude double, baro_altitude double, avg_velocity_kmh double, "
              "max_velocity_kmh double, avg_altitude double, max_altitude double, avg_vertical_rate double, "
              "observation_count int, on_ground_count int, altitude_level string, flight_region string, "
              "predicted_velocity double, anomaly_score double, cluster_id int, window_start timestamp, "
              "window_end timestamp, last_updated timestamp")


def rollup(spark, rows):
    """Rollup rows for the test: (id, icao24, country, speed, altitude, score, minutes ago)."""
    full = []
    for i, icao, country, speed, alt, score, ago in rows:
        full.append((i, 1, icao, f"C{i}", country, 1.0, 2.0, alt, speed, speed, alt, alt, 0.0, 2, 1,
                     "low", "europe_africa", None, score, None, NOW, NOW, NOW - dt.timedelta(minutes=ago)))
    return spark.createDataFrame(full, ROLLUP_DDL)


def test_summary_with_no_recent_rows(spark):
    r = rollup(spark, [(1, "a", "X", 100.0, 50.0, None, 0)])
    got = serving.summary_metrics(r, as_of=NOW + dt.timedelta(hours=1)).collect()[0]
    assert tuple(got) == (0, None, None, 0, None)


def test_summary_counts_and_rounding(spark):
    r = rollup(spark, [(1, "a", "X", 100.0, 50.0, None, 0), (2, "a", "Y", 100.1, 51.0, None, 9),
                       (3, "b", None, None, None, None, 11)])
    got = serving.summary_metrics(r).collect()[0]
    assert tuple(got) == (1, 100.1, 51.0, 2, 2)


def test_velocity_histogram_edges(spark):
    r = rollup(spark, [(1, "a", "X", 0.0, 1.0, None, 0), (2, "b", "X", 49.99, 1.0, None, 0),
                       (3, "c", "X", 50.0, 1.0, None, 0)])
    got = {row.velocity_bucket: row["count"] for row in serving.velocity_histogram(r).collect()}
    assert got == {0.0: 1, 50.0: 1}


def test_severity_tiers(spark):
    r = rollup(spark, [(1, "a", "X", 1.0, 1.0, 0.64, 0), (2, "b", "X", 1.0, 1.0, 0.65, 0),
                       (3, "c", "X", 1.0, 1.0, 0.8, 0), (4, "d", "X", 1.0, 1.0, None, 0)])
    got = {row.id: (row.severity, row.score_pct) for row in serving.anomaly_severity(r).collect()}
    assert got == {1: ("green", 64.0), 2: ("orange", 65.0), 3: ("red", 80.0), 4: (None, None)}


def test_country_leaderboard_counts_appearances(spark):
    ddl = "id long, batch_id long, origin_country string, flight_count int, avg_altitude double, " \
          "avg_velocity double, snapshot_time timestamp"
    rows = [(i, i, "X", 1, 100.0 * i, None, NOW) for i in range(1, 4)] + [(9, 9, None, 5, 1.0, 1.0, NOW)]
    got = serving.country_leaderboard(spark.createDataFrame(rows, ddl)).collect()
    assert [(g["rank"], g.origin_country, g.flight_count, g.avg_altitude, g.avg_velocity) for g in got] == \
        [(1, "X", 3, 200.0, None)]


def test_equal_scores_normalize_to_zero(spark):
    r = rollup(spark, [(1, "a", "X", 1.0, 1.0, 0.5, 0), (2, "b", "X", 1.0, 1.0, 0.5, 0)])
    assert [row.normalized for row in serving.normalize_scores(r).collect()] == [0.0, 0.0]


def staged(spark, rows):
    ddl = "id long, velocity_kmh double, true_track double, on_ground boolean, baro_altitude double"
    return spark.createDataFrame(rows, ddl).withColumn("vertical_rate", F.lit(None).cast("double"))


def test_heading_histogram_bins(spark):
    s = staged(spark, [(1, 1.0, 0.0, None, None), (2, 1.0, 10.0, None, None), (3, 1.0, 360.0, None, None),
                       (4, 1.0, 361.0, None, None), (5, 1.0, None, None, None)])
    got = {r.bin: r["count"] for r in profiling.heading_histogram(s).collect()}
    assert len(got) == 36 and got[0] == 1 and got[1] == 1 and got[35] == 1 and sum(got.values()) == 3


def test_speed_histogram_includes_top_value(spark):
    s = staged(spark, [(1, 1200.0, None, None, None), (2, -1.0, None, None, None), (3, 0.0, None, None, None)])
    got = {r.bin: r["count"] for r in profiling.speed_histogram(s).collect()}
    assert len(got) == 40 and got[39] == 1 and got[0] == 1


def test_speed_by_status_box(spark):
    rows = [(i, float(v), None, True, None) for i, v in enumerate([1, 2, 3, 4, 100])]
    got = profiling.speed_by_status(staged(spark, rows)).collect()[0]
    assert (got.q1, got.median, got.q3) == (2.0, 3.0, 4.0)
    assert (got.lower_whisker, got.upper_whisker, got.outliers) == (1.0, 4.0, 1)


def test_median_and_population_scale(spark):
    r = rollup(spark, [(i, "a", "X", v, v, None, 0) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])])
    r = r.withColumn("baro_altitude", r.avg_altitude)
    nulls = rollup(spark, [(9, "z", "X", None, None, None, 0)])
    got = {row.id: row.baro_altitude for row in impute_features(r.unionByName(nulls)).collect()}
    assert got[9] == 2.5
    scaled = standard_scale(r, ["avg_velocity_kmh"]).orderBy("id").collect()
    std = (sum((v - 4.0) ** 2 for v in [1, 2, 3, 10]) / 4) ** 0.5
    assert abs(std - 3.5355) < 1e-4
    assert abs(scaled[0].avg_velocity_kmh - (1.0 - 4.0) / std) < 1e-12


def test_correlation_is_pairwise_and_null_without_variance(spark):
    s = staged(spark, [(1, 1.0, 5.0, None, 10.0), (2, 2.0, 5.0, None, 20.0), (3, 3.0, None, None, None)])
    got = {(r.x, r.y): r.corr for r in profiling.correlation_matrix(s).collect()}
    assert len(got) == 64
    assert got[("velocity_kmh", "baro_altitude")] == 1.0 or abs(got[("velocity_kmh", "baro_altitude")] - 1) < 1e-12
    assert got[("true_track", "velocity_kmh")] is None
    assert got[("velocity_kmh", "velocity_kmh")] == 1.0
