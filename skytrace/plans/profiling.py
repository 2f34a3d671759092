"""Profiling and feature jobs over the staged observations and the rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.operators import features, profiling
from skytrace.plans.common import table
from skytrace.schemas import CLUSTER_FEATURES


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "staged_observations")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(_staged(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_describe_numeric(_staged(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(_staged(spark, data_dir))


def unique_aircraft_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unique_aircraft_by_country(_staged(spark, data_dir))


def altitude_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.altitude_value_counts(_staged(spark, data_dir))


def speed_altitude_sample(spark: SparkSession, data_dir: str, limit: int = 2000, seed: int = 42) -> DataFrame:
    return profiling.speed_altitude_sample(_staged(spark, data_dir), limit, seed)


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.speed_histogram(_staged(spark, data_dir))


def heading_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.heading_histogram(_staged(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_staged(spark, data_dir))


def speed_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.speed_by_status(_staged(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_summary(_staged(spark, data_dir))


def speed_altitude_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.speed_altitude_density(table(spark, data_dir, "flight_rollup"))


def classify_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.classify_positions(_staged(spark, data_dir))


def observation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.observation_features(_staged(spark, data_dir))


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.flight_features(table(spark, data_dir, "flight_rollup"))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute_features(table(spark, data_dir, "flight_rollup"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standard_scale(table(spark, data_dir, "flight_rollup"), CLUSTER_FEATURES)
