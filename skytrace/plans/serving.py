"""Dashboard and notebook query jobs over the stored rollup, country and hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators import density
from skytrace.operators import serving as q
from skytrace.operators.rollups import aircraft_rollup
from skytrace.sources.messages import parse_with_batch
from skytrace.plans.common import table


def _rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "flight_rollup")


def summary_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.summary_metrics(_rollup(spark, data_dir), as_of)


def active_flights(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.active_flights(_rollup(spark, data_dir), as_of)


def flight_map(spark: SparkSession, data_dir: str, as_of=None, country: str | None = None,
               limit: int = 2000) -> DataFrame:
    return q.flight_map(_rollup(spark, data_dir), as_of, country, limit)


def flight_map_filled(spark: SparkSession, data_dir: str, as_of=None, country: str | None = None,
                      limit: int = 2000) -> DataFrame:
    return q.flight_map_filled(_rollup(spark, data_dir), as_of, country, limit)


def country_leaderboard(spark: SparkSession, data_dir: str, as_of=None, minutes: float = 30,
                        limit: int = 30) -> DataFrame:
    return q.country_leaderboard(table(spark, data_dir, "country_summary"), as_of, minutes, limit)


def top_countries(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.top_countries(table(spark, data_dir, "country_summary"), as_of)


def velocity_histogram(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.velocity_histogram(_rollup(spark, data_dir), as_of)


def altitude_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.altitude_distribution(_rollup(spark, data_dir), as_of)


def traffic_time_series(spark: SparkSession, data_dir: str, hours: float = 24, as_of=None) -> DataFrame:
    return q.traffic_time_series(table(spark, data_dir, "hourly_partials"), hours, as_of)


def heatmap_points(spark: SparkSession, data_dir: str, as_of=None, limit: int = 3000) -> DataFrame:
    return q.heatmap_points(_rollup(spark, data_dir), as_of, limit)


def density_grid(spark: SparkSession, data_dir: str, as_of=None, minutes: float = 30,
                 cell: float = 1.0, null_weight: float = 1.0) -> DataFrame:
    return q.density_grid(_rollup(spark, data_dir), as_of, minutes, cell, null_weight)


def smoothed_density(spark: SparkSession, data_dir: str, as_of=None, minutes: float = 30, cell: float = 0.25, radius: int = 8) -> DataFrame:
    """Smooth map of recent traffic, each position weighted by its mean speed (1 where unknown)."""
    points = q.recent(_rollup(spark, data_dir), "last_updated", as_of, minutes)
    return density.smoothed_density(points.select("longitude", "latitude", F.coalesce("avg_velocity_kmh", F.lit(1.0)).alias("weight")), cell, radius)


def cluster_points(spark: SparkSession, data_dir: str, as_of=None, limit: int = 1000) -> DataFrame:
    return q.cluster_points(_rollup(spark, data_dir), as_of, limit)


def anomaly_flights(spark: SparkSession, data_dir: str, as_of=None, threshold: float = 0.7,
                    limit: int = 50) -> DataFrame:
    return q.anomaly_flights(_rollup(spark, data_dir), as_of, threshold, limit)


def anomaly_top(spark: SparkSession, data_dir: str, as_of=None, threshold: float = 0.7,
                limit: int = 20) -> DataFrame:
    return q.anomaly_top(_rollup(spark, data_dir), as_of, threshold, limit)


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.anomaly_severity(_rollup(spark, data_dir))


def all_anomalies(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    return q.all_anomalies(_rollup(spark, data_dir), threshold)


def distinct_countries(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.distinct_countries(_rollup(spark, data_dir), as_of)


def region_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.region_summary(_rollup(spark, data_dir), as_of)


def region_radar(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return q.region_radar(_rollup(spark, data_dir), as_of)


def position_sample(spark: SparkSession, data_dir: str, as_of=None, limit: int = 3000) -> DataFrame:
    return q.position_sample(_rollup(spark, data_dir), as_of, limit)


def normalize_scores(spark: SparkSession, data_dir: str, as_of=None, minutes: float = 30) -> DataFrame:
    return q.normalize_scores(_rollup(spark, data_dir), as_of, minutes)


def anomaly_rate(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    return q.anomaly_rate(_rollup(spark, data_dir), threshold)


def anomaly_score_histogram(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    return q.anomaly_score_histogram(_rollup(spark, data_dir), threshold)


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.regression_report(_rollup(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    return q.actual_vs_predicted(_rollup(spark, data_dir), limit)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["flight_messages", "staged_observations", "flight_rollup", "country_summary",
             "hourly_partials"]
    return q.table_counts({n: table(spark, data_dir, n) for n in names})


def recent_staging(spark: SparkSession, data_dir: str, as_of=None, hours: float = 1,
                   limit: int = 5000) -> DataFrame:
    return q.recent_staging(table(spark, data_dir, "staged_observations"), as_of, hours, limit)


def live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures straight from the landed topic: parse and enrich the messages, roll
    them up per batch and aircraft, and summarise the freshly written rows."""
    rolled = aircraft_rollup(parse_with_batch(table(spark, data_dir, "flight_messages")))
    return q.summary_metrics(rolled.withColumn("last_updated", F.col("window_end")), as_of=None)
