"""Dashboard and notebook queries over the rollup, country summary and hourly tables.

Every look-back is ``column >= as_of - interval`` with no upper bound. ``as_of`` defaults
to the newest value of the look-back column; it is resolved once (a one-column
aggregate) and then used as a literal, so the time filter reaches the Parquet scan.
Every ordering ends with a unique key, and top-k queries plan as a bounded
``TakeOrderedAndProject`` rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.numeric import micros_literal, utc_hour
from skytrace.sources.tables import resolve_as_of

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def recent(df: DataFrame, column: str, as_of=None, minutes: float = 30) -> DataFrame:
    """Rows with ``column >= as_of - minutes``; no rows when the table is empty."""
    now = resolve_as_of(df, column, as_of)
    if now is None:
        return df.limit(0)
    return df.filter(F.col(column) >= micros_literal(now - int(minutes * MINUTE)))


def summary_metrics(rollup: DataFrame, as_of=None, minutes: float = 10) -> DataFrame:
    """Headline figures over recent rollup rows; with none: 0, null, null, 0, null."""
    r = recent(rollup, "last_updated", as_of, minutes)
    return r.agg(
        F.count_distinct("icao24").alias("active_flights"),
        F.round(F.avg("avg_velocity_kmh"), 1).alias("avg_speed_kmh"),
        F.round(F.avg("avg_altitude"), 0).alias("avg_altitude_m"),
        F.count_distinct("origin_country").alias("countries"),
        F.sum("on_ground_count").cast("long").alias("on_ground"))


def active_flights(rollup: DataFrame, as_of=None, minutes: float = 5) -> DataFrame:
    r = recent(rollup, "last_updated", as_of, minutes)
    return r.agg(F.count_distinct("icao24").alias("active_flights"),
                 F.avg("avg_velocity_kmh").alias("avg_speed"))


FLIGHT_MAP_COLUMNS = ["id", "icao24", "callsign", "origin_country", "longitude", "latitude",
                      "baro_altitude", "avg_velocity_kmh", "altitude_level", "flight_region",
                      "cluster_id", "anomaly_score", "last_updated"]


def flight_map(rollup: DataFrame, as_of=None, country: str | None = None, limit: int = 2000,
               minutes: float = 15) -> DataFrame:
    """Newest located rows for the live map, optionally one country (exact text)."""
    r = recent(rollup, "last_updated", as_of, minutes).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if country:
        r = r.filter(F.col("origin_country") == F.lit(country))
    return (r.select(*FLIGHT_MAP_COLUMNS)
             .orderBy(F.col("last_updated").desc(), F.col("id").asc()).limit(limit))


def flight_map_filled(rollup: DataFrame, as_of=None, country: str | None = None,
                      limit: int = 2000) -> DataFrame:
    """Live-map rows with display defaults for null callsign, country, altitude and speed."""
    m = flight_map(rollup, as_of, country, limit)
    return m.select(
        "id", "icao24",
        F.coalesce("callsign", F.lit("N/A")).alias("callsign"),
        F.coalesce("origin_country", F.lit("Unknown")).alias("origin_country"),
        "longitude", "latitude",
        F.coalesce("baro_altitude", F.lit(0.0)).alias("baro_altitude"),
        F.coalesce("avg_velocity_kmh", F.lit(0.0)).alias("avg_velocity_kmh"),
        "altitude_level", "flight_region")


def country_leaderboard(summary: DataFrame, as_of=None, minutes: float = 30,
                        limit: int = 30) -> DataFrame:
    """Countries by summed aircraft-batch appearances, with unweighted mean altitude/speed."""
    r = recent(summary, "snapshot_time", as_of, minutes).filter(F.col("origin_country").isNotNull())
    top = (r.groupBy("origin_country")
            .agg(F.sum("flight_count").cast("long").alias("flight_count"),
                 F.avg("avg_altitude").alias("avg_altitude"),
                 F.avg("avg_velocity").alias("avg_velocity"))
            .orderBy(F.col("flight_count").desc(), F.col("origin_country").asc())
            .limit(limit))
    # The window runs over at most ``limit`` rows.
    rank = F.row_number().over(Window.orderBy(F.col("flight_count").desc(),
                                              F.col("origin_country").asc()))
    return top.select(rank.cast("int").alias("rank"), "origin_country", "flight_count",
                      "avg_altitude", "avg_velocity")


def top_countries(summary: DataFrame, as_of=None, minutes: float = 60, limit: int = 10) -> DataFrame:
    r = recent(summary, "snapshot_time", as_of, minutes).filter(F.col("origin_country").isNotNull())
    return (r.groupBy("origin_country")
             .agg(F.sum("flight_count").cast("long").alias("total_flights"))
             .orderBy(F.col("total_flights").desc(), F.col("origin_country").asc())
             .limit(limit))


def velocity_histogram(rollup: DataFrame, as_of=None, minutes: float = 30,
                       width: float = 50.0) -> DataFrame:
    r = recent(rollup, "last_updated", as_of, minutes).filter(F.col("avg_velocity_kmh") > 0)
    bucket = (F.floor(F.col("avg_velocity_kmh") / width) * width).cast("double")
    return (r.groupBy(bucket.alias("velocity_bucket")).count()
             .orderBy("velocity_bucket"))


def altitude_distribution(rollup: DataFrame, as_of=None, minutes: float = 30) -> DataFrame:
    """Rows per stored band with each band's percentage share (window over the bands only)."""
    r = recent(rollup, "last_updated", as_of, minutes).filter(F.col("altitude_level").isNotNull())
    counts = r.groupBy("altitude_level").count()
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("count") / total * 100.0)
                  .orderBy(F.col("count").desc(), F.col("altitude_level").asc()))


def traffic_time_series(partials: DataFrame, hours: float = 24, as_of=None) -> DataFrame:
    """Hourly series from the hourly partials: summed counts and unweighted mean speed and
    altitude; hours without rows are absent. ``as_of`` defaults to the newest hour plus one."""
    if as_of is None:
        newest = resolve_as_of(partials, "bucket", None)
        if newest is None:
            return partials.select(F.col("bucket").alias("hour"), "flight_count",
                                   "avg_velocity", "avg_altitude").limit(0)
        now = newest + HOUR
    else:
        now = resolve_as_of(partials, "bucket", as_of)
    r = partials.filter(F.col("bucket") >= micros_literal(now - int(hours * HOUR)))
    return (r.groupBy(utc_hour("bucket").alias("hour"))
             .agg(F.sum("flight_count").cast("long").alias("flight_count"),
                  F.avg("avg_velocity").alias("avg_velocity"),
                  F.avg("avg_altitude").alias("avg_altitude"))
             .orderBy("hour"))


def _located(rollup: DataFrame, as_of, minutes: float) -> DataFrame:
    return recent(rollup, "last_updated", as_of, minutes).filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def heatmap_points(rollup: DataFrame, as_of=None, limit: int = 3000, minutes: float = 30) -> DataFrame:
    return (_located(rollup, as_of, minutes)
            .select("id", "longitude", "latitude", F.col("avg_velocity_kmh").alias("weight"))
            .orderBy("id").limit(limit))


def density_grid(rollup: DataFrame, as_of=None, minutes: float = 30, cell: float = 1.0,
                 null_weight: float = 1.0) -> DataFrame:
    """Speed-weighted counts on a regular degree grid over all recent located rows."""
    r = _located(rollup, as_of, minutes)
    return (r.groupBy((F.floor(F.col("longitude") / cell) * cell).cast("double").alias("cell_lon"),
                      (F.floor(F.col("latitude") / cell) * cell).cast("double").alias("cell_lat"))
             .agg(F.count(F.lit(1)).alias("points"),
                  F.sum(F.coalesce("avg_velocity_kmh", F.lit(float(null_weight)))).alias("weight")))


def cluster_points(rollup: DataFrame, as_of=None, limit: int = 1000, minutes: float = 30) -> DataFrame:
    r = recent(rollup, "last_updated", as_of, minutes).filter(
        F.col("cluster_id").isNotNull() & F.col("longitude").isNotNull())
    return (r.select("id", "icao24", "callsign", "longitude", "latitude", "avg_velocity_kmh",
                     "avg_altitude", "cluster_id", "anomaly_score", "predicted_velocity")
             .orderBy("id").limit(limit))


ANOMALY_COLUMNS = ["id", "icao24", "callsign", "origin_country", "longitude", "latitude",
                   "avg_velocity_kmh", "avg_altitude", "anomaly_score"]


def anomaly_flights(rollup: DataFrame, as_of=None, threshold: float = 0.7, limit: int = 50,
                    minutes: float = 30) -> DataFrame:
    r = recent(rollup, "last_updated", as_of, minutes).filter(F.col("anomaly_score") >= threshold)
    return (r.select(*ANOMALY_COLUMNS)
             .orderBy(F.col("anomaly_score").desc(), F.col("id").asc()).limit(limit))


def anomaly_top(rollup: DataFrame, as_of=None, threshold: float = 0.7, limit: int = 20) -> DataFrame:
    """Top anomalies labelled by callsign as stored, else by address."""
    top = anomaly_flights(rollup, as_of, threshold, limit)
    label = F.when(F.col("callsign").isNotNull() & (F.col("callsign") != ""),
                   F.col("callsign")).otherwise(F.col("icao24"))
    return top.select("id", label.alias("label"), "anomaly_score")


def anomaly_severity(rollup: DataFrame) -> DataFrame:
    """Severity tier (red >= 0.8, orange >= 0.65, else green) and percent to 1 decimal."""
    s = F.col("anomaly_score")
    tier = F.when(s.isNull(), F.lit(None)).when(s >= 0.8, "red").when(s >= 0.65, "orange").otherwise("green")
    return rollup.select("id", "anomaly_score", tier.alias("severity"),
                         F.round(s * 100.0, 1).alias("score_pct"))


def all_anomalies(rollup: DataFrame, threshold: float = 0.7) -> DataFrame:
    return (rollup.filter(F.col("anomaly_score") >= threshold)
                  .select("id", "icao24", "callsign", "anomaly_score", "last_updated")
                  .orderBy(F.col("anomaly_score").desc(), F.col("id").asc()))


def distinct_countries(rollup: DataFrame, as_of=None, minutes: float = 30) -> DataFrame:
    r = recent(rollup, "last_updated", as_of, minutes).filter(F.col("origin_country").isNotNull())
    return r.select("origin_country").distinct().orderBy("origin_country")


def region_summary(rollup: DataFrame, as_of=None, minutes: float = 30) -> DataFrame:
    r = recent(rollup, "last_updated", as_of, minutes).filter(F.col("flight_region").isNotNull())
    return (r.groupBy("flight_region")
             .agg(F.count_distinct("icao24").alias("flight_count"),
                  F.avg("avg_velocity_kmh").alias("avg_velocity"),
                  F.avg("avg_altitude").alias("avg_altitude"))
             .orderBy(F.col("flight_count").desc(), F.col("flight_region").asc()))


def region_radar(rollup: DataFrame, as_of=None, minutes: float = 30) -> DataFrame:
    """Regions without ``unknown``, count and speed scaled to the greatest region (window
    over the handful of region rows only)."""
    s = region_summary(rollup, as_of, minutes).filter(F.col("flight_region") != "unknown")
    everything = Window.partitionBy()
    top_count = F.max("flight_count").over(everything)
    top_speed = F.max("avg_velocity").over(everything)
    return s.select(
        "flight_region", "flight_count", "avg_velocity",
        (F.col("flight_count") / top_count * 100.0).alias("count_index"),
        F.when(top_speed != 0, F.try_divide(F.col("avg_velocity"), top_speed) * 100.0)
         .alias("speed_index"))


POSITION_COLUMNS = ["id", "icao24", "callsign", "origin_country", "longitude", "latitude",
                    "avg_velocity_kmh", "avg_altitude", "altitude_level", "flight_region"]


def position_sample(rollup: DataFrame, as_of=None, limit: int = 3000, minutes: float = 30) -> DataFrame:
    return _located(rollup, as_of, minutes).select(*POSITION_COLUMNS).orderBy("id").limit(limit)


def normalize_scores(rollup: DataFrame, as_of=None, minutes: float = 30) -> DataFrame:
    """Min-max rescaling of recent anomaly scores; all 0 when they are all equal.
    The two bounds are one small aggregate used as literals."""
    r = recent(rollup, "last_updated", as_of, minutes).filter(F.col("anomaly_score").isNotNull())
    lo, hi = r.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    if lo is None:
        return r.select("id", "anomaly_score", F.lit(None).cast("double").alias("normalized"))
    span = float(hi) - float(lo)
    norm = (F.lit(0.0) if span == 0 else (F.col("anomaly_score") - F.lit(float(lo))) / F.lit(span))
    return r.select("id", "anomaly_score", norm.alias("normalized"))


def anomaly_rate(rollup: DataFrame, threshold: float = 0.7) -> DataFrame:
    s = rollup.filter(F.col("anomaly_score").isNotNull())
    agg = s.agg(F.count(F.lit(1)).alias("scored"),
                F.count_if(F.col("anomaly_score") >= threshold).alias("flagged"))
    return agg.select("scored", "flagged",
                      F.round(F.try_divide(F.col("flagged") * 100.0, F.col("scored")), 2).alias("pct"))


def anomaly_score_histogram(rollup: DataFrame, threshold: float = 0.7, bins: int = 50) -> DataFrame:
    """Equal-width score bins split by flag; the greatest score goes in the last bin."""
    s = rollup.filter(F.col("anomaly_score").isNotNull())
    lo, hi = s.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    if lo is None:
        return s.select(F.lit(0).alias("bin"), F.lit(True).alias("flagged"),
                        F.lit(0.0).alias("bin_low"), F.lit(0).cast("long").alias("count")).limit(0)
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((F.col("anomaly_score") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    return (s.groupBy(b.cast("int").alias("bin"), (F.col("anomaly_score") >= threshold).alias("flagged"))
             .count()
             .select("bin", "flagged", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_low"), "count"))


def regression_report(rollup: DataFrame) -> DataFrame:
    """MAE, RMSE and R² of stored predictions; R² is null when the target has no variance."""
    p = rollup.filter(F.col("predicted_velocity").isNotNull() & F.col("avg_velocity_kmh").isNotNull())
    err = F.col("avg_velocity_kmh") - F.col("predicted_velocity")
    agg = p.agg(F.count(F.lit(1)).alias("n"),
                F.avg(F.abs(err)).alias("mae"),
                F.avg(err * err).alias("mse"),
                F.sum(err * err).alias("sse"),
                F.var_pop("avg_velocity_kmh").alias("var"))
    sst = F.col("var") * F.col("n")
    return agg.select("n", "mae", F.sqrt("mse").alias("rmse"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def actual_vs_predicted(rollup: DataFrame, limit: int = 500) -> DataFrame:
    """The first ``limit`` (by id) observed/predicted pairs with one axis range over all pairs."""
    pairs = rollup.filter(F.col("predicted_velocity").isNotNull() & F.col("avg_velocity_kmh").isNotNull())
    lo, hi = pairs.agg(F.least(F.min("avg_velocity_kmh"), F.min("predicted_velocity")),
                       F.greatest(F.max("avg_velocity_kmh"), F.max("predicted_velocity"))).first()
    return (pairs.select("id", F.col("avg_velocity_kmh").alias("actual"),
                         F.col("predicted_velocity").alias("predicted"))
                 .orderBy("id").limit(limit)
                 .withColumn("axis_min", F.lit(lo).cast("double"))
                 .withColumn("axis_max", F.lit(hi).cast("double")))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given tables stacked into one table (one scan each)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_staging(staged: DataFrame, as_of=None, hours: float = 1, limit: int = 5000) -> DataFrame:
    r = recent(staged, "ingested_at", as_of, hours * 60)
    return (r.select("id", "icao24", "callsign", "origin_country", "longitude", "latitude",
                     "baro_altitude", "velocity_kmh", "true_track", "vertical_rate", "on_ground",
                     "altitude_level", "flight_region", "ingested_at")
             .orderBy(F.col("ingested_at").desc(), F.col("id").asc()).limit(limit))
