"""Rows models train on, and the reproducible train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.numeric import micros_literal
from skytrace.schemas import ANOMALY_FEATURES, CLUSTER_FEATURES
from skytrace.sources.tables import resolve_as_of

DAY = 86_400_000_000

TRAINING_COLUMNS = ["id", "icao24", "origin_country", "avg_velocity_kmh", "max_velocity_kmh",
                    "avg_altitude", "max_altitude", "avg_vertical_rate", "observation_count",
                    "on_ground_count", "altitude_level", "flight_region", "baro_altitude",
                    "last_updated"]


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_set(rollup: DataFrame, as_of=None, days: float = 7) -> DataFrame:
    """Rollup rows of the look-back with mean speed and mean altitude present, flagged by
    which models they are complete for. No row cap; replayed rows stay."""
    now = resolve_as_of(rollup, "last_updated", as_of)
    rows = rollup
    if now is not None:
        rows = rows.filter(F.col("last_updated") >= micros_literal(now - int(days * DAY)))
    rows = rows.filter(F.col("avg_velocity_kmh").isNotNull() & F.col("avg_altitude").isNotNull())
    return rows.select(
        *TRAINING_COLUMNS,
        _all_present(["baro_altitude", "avg_vertical_rate", "avg_velocity_kmh"]).alias("complete_velocity"),
        _all_present(CLUSTER_FEATURES).alias("complete_cluster"),
        _all_present(ANOMALY_FEATURES).alias("complete_anomaly"))


def unit_hash(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from a key and a seed (stable across partitionings)."""
    h = F.xxhash64(key, F.lit(seed))
    return (F.abs(h % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0))


def train_test_split(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Adds ``split`` ('train' or 'test') from a seeded hash of the row id alone."""
    return rows.withColumn("split", F.when(unit_hash(F.col("id"), seed) < test_fraction, "test")
                                     .otherwise("train"))
