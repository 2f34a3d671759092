"""Derived features: per observation, per rollup row, the speed model's inputs with
median imputation, and population standardisation.

Scale statistics (medians, means, deviations) are one small aggregate each, applied as
literals, so no join or window is needed to attach them to the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.classify import (
    altitude_level,
    flight_region,
    flight_region_strict,
    ground_status,
    velocity_bin,
    velocity_kmh,
)
from skytrace.functions.numeric import clipped_log1p, heading_radians, safe_ratio
from skytrace.operators.quantiles import medians
from skytrace.schemas import VELOCITY_FEATURES


def classify_positions(staged: DataFrame) -> DataFrame:
    """Speed, band and both region variants recomputed from each observation's own values."""
    return staged.select(
        "id", velocity_kmh("velocity").alias("velocity_kmh"),
        altitude_level("baro_altitude").alias("altitude_level"),
        flight_region("longitude", "latitude").alias("flight_region"),
        flight_region_strict("longitude", "latitude").alias("region_strict"))


def observation_features(staged: DataFrame) -> DataFrame:
    rad = heading_radians("true_track")
    return staged.select(
        "id",
        (F.col("velocity") * F.lit(3.6)).alias("velocity_kmh_recalc"),
        clipped_log1p("baro_altitude").alias("altitude_log"),
        clipped_log1p("velocity_kmh").alias("velocity_log"),
        velocity_bin("velocity_kmh").alias("velocity_bin"),
        F.abs(F.coalesce("geo_altitude", F.lit(0.0)) - F.coalesce("baro_altitude", F.lit(0.0)))
         .alias("altitude_geo_diff"),
        rad.alias("heading_rad"), F.sin(rad).alias("heading_sin"), F.cos(rad).alias("heading_cos"),
        ground_status("on_ground").alias("ground_status"))


def with_flight_features(rollup: DataFrame) -> DataFrame:
    """Adds the model features to rollup rows, or to rows of another table that has some of their columns.

    A missing mean speed comes from ``velocity`` in m/s. Where the rows have no heading,
    ``true_track`` is 0; ``vertical_rate`` and ``baro_altitude`` fall back to their means.
    Columns that exist are kept. What can't be derived for lack of columns is 0 for the ratio
    and the speed gap and null for the rest.
    """
    if "avg_velocity_kmh" not in rollup.columns and "velocity" in rollup.columns:
        rollup = rollup.withColumn("avg_velocity_kmh", F.col("velocity").cast("double") * 3.6)
    held = set(rollup.columns)

    def derived(value: Callable[..., Column], *needed: str, otherwise: float | None = None) -> Column:
        return value(*needed) if held.issuperset(needed) else F.lit(otherwise).cast("double")

    def gap(greatest: str, mean: str) -> Column:
        return F.abs(F.coalesce(greatest, F.lit(0.0)) - F.coalesce(mean, F.lit(0.0)))

    def number(name: str) -> Column:
        return F.col(name).cast("double")

    fallbacks = {
        "vertical_rate": derived(number, "avg_vertical_rate"),
        "true_track": F.lit(0.0),
        "baro_altitude": derived(number, "avg_altitude"),
    }
    return rollup.withColumns({
        "on_ground_ratio": derived(safe_ratio, "on_ground_count", "observation_count", otherwise=0.0),
        "altitude_log": derived(clipped_log1p, "avg_altitude"),
        "velocity_log": derived(clipped_log1p, "avg_velocity_kmh"),
        "speed_delta": derived(gap, "max_velocity_kmh", "avg_velocity_kmh", otherwise=0.0),
        **{name: value for name, value in fallbacks.items() if name not in held},
    })


def flight_features(rollup: DataFrame) -> DataFrame:
    f = with_flight_features(rollup)
    return f.select("id", "on_ground_ratio", "altitude_log", "velocity_log", "speed_delta",
                    F.col("baro_altitude").cast("double").alias("baro_altitude"),
                    "vertical_rate", "true_track")


def impute_with(df: DataFrame, fill: dict[str, float | None]) -> DataFrame:
    """Replace nulls (and NaN) of each column by its fill value; a missing fill gives 0."""
    out = {}
    for c, m in fill.items():
        v = F.col(c).cast("double")
        out[c] = F.coalesce(F.when(~F.isnan(v), v), F.lit(0.0 if m is None else float(m)))
    return df.withColumns(out)


def impute_features(rollup: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Speed-model features with each null replaced by the feature's median over the rows
    passed in; a feature with no values at all, or without a column, becomes 0."""
    features = features or VELOCITY_FEATURES
    f = with_flight_features(rollup)
    f = f.withColumns({c: F.lit(0.0) for c in features if c not in f.columns})
    fill = medians(f, features)
    return impute_with(f, fill).select("id", *features)


def scale_stats(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (one aggregate)."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(features)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(features)]
                 ).first()
    return {c: (float(row[f"m_{i}"] or 0.0), float(row[f"s_{i}"] or 0.0)) for i, c in enumerate(features)}


def scaled_columns(stats: dict[str, tuple[float, float]]):
    """(x − mean) / std per feature; a zero std only centres."""
    cols = {}
    for c, (mean, std) in stats.items():
        centred = F.col(c).cast("double") - F.lit(mean)
        cols[c] = centred / F.lit(std) if std > 0 else centred
    return cols


def complete(df: DataFrame, features: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def standard_scale(rollup: DataFrame, features: list[str]) -> DataFrame:
    """Complete rows with every feature standardised to zero mean and unit population std."""
    rows = complete(rollup, features)
    stats = scale_stats(rows, features)
    return rows.select("id", *[c.alias(n) for n, c in scaled_columns(stats).items()])
