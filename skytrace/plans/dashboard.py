"""One dashboard refresh: all nine chart datasets over one shared slice and one clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.numeric import micros_literal
from skytrace.operators import serving as q
from skytrace.plans.common import table
from skytrace.sources.tables import resolve_as_of

SLICE_MINUTES = 30


def dashboard_datasets(rollup: DataFrame, summary: DataFrame, partials: DataFrame, as_of=None,
                       country: str | None = None, hours: float = 24) -> dict[str, DataFrame]:
    """The nine datasets, all against one ``as_of`` (default the newest rollup update).

    The rollup is cut once to the widest look-back (30 minutes) and persisted; every
    rollup chart reads that slice, so the table is scanned once per refresh.
    """
    now = resolve_as_of(rollup, "last_updated", as_of)
    if as_of is not None:
        # A clock in the past sees nothing of what came after it.
        rollup, summary, partials = (df.filter(F.col(c) <= micros_literal(now)) for df, c in (
            (rollup, "last_updated"), (summary, "snapshot_time"), (partials, "bucket")))
    if now is None:
        now = 0
    cut = rollup.filter(F.col("last_updated") >= micros_literal(now - SLICE_MINUTES * q.MINUTE)).persist()
    return {
        "flight_map": q.flight_map(cut, now, country),
        "country_bars": q.country_leaderboard(summary, now),
        "velocity_histogram": q.velocity_histogram(cut, now),
        "altitude_distribution": q.altitude_distribution(cut, now),
        "time_series": q.traffic_time_series(partials, hours, now),
        "heatmap": q.heatmap_points(cut, now),
        "clusters": q.cluster_points(cut, now),
        "anomalies": q.anomaly_flights(cut, now),
        "regions": q.region_summary(cut, now),
    }


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of=None, country: str | None = None,
                      hours: float = 24) -> DataFrame:
    """The nine datasets stacked as rows of (dataset, row as JSON)."""
    sets = dashboard_datasets(table(spark, data_dir, "flight_rollup"),
                              table(spark, data_dir, "country_summary"),
                              table(spark, data_dir, "hourly_partials"), as_of, country, hours)
    out = None
    for name, df in sets.items():
        rows = df.select(F.lit(name).alias("dataset"),
                         F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
