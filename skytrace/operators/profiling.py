"""Profiles of the staged observations and the rollup: descriptive statistics, missing
values, value counts, histograms, correlations, box statistics and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.classify import altitude_level, ground_status
from skytrace.functions.numeric import clipped_log1p, heading_cos, heading_sin
from skytrace.operators.quantiles import approx_quantiles, exact_quantiles

DESCRIBE_COLUMNS = ["longitude", "latitude", "baro_altitude", "velocity_kmh", "true_track",
                    "vertical_rate"]


def _long_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                      for c in columns])
    return df.select(F.inline(cells))


def _column_order(columns: list[str]):
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))


def describe_numeric(staged: DataFrame, columns: list[str] | None = None,
                     digits: int = 2) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column, rounded."""
    columns = columns or DESCRIBE_COLUMNS
    moments = (_long_stats(staged, columns).groupBy("column_name")
               .agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                    F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                    F.max("v").alias("max")))
    qs = exact_quantiles(staged, columns, [0.25, 0.5, 0.75]).drop("n")
    names = staged.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(qs, "column_name", "left")

    def r(c: str):
        return F.round(F.col(c), digits)

    return (out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                       r("mean").alias("mean"),
                       F.when(F.col("count") >= 2, r("std")).alias("std"),
                       r("min").alias("min"), r("q0").alias("p25"), r("q1").alias("p50"),
                       r("q2").alias("p75"), r("max").alias("max"))
               .orderBy(_column_order(columns)))


def approx_describe_numeric(staged: DataFrame, columns: list[str] | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean, min and max with sketch quartiles (rank error at most n / accuracy)."""
    columns = columns or DESCRIBE_COLUMNS
    moments = (_long_stats(staged, columns).groupBy("column_name")
               .agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                    F.min("v").alias("min"), F.max("v").alias("max")))
    qs = approx_quantiles(staged, columns, [0.25, 0.5, 0.75], accuracy).drop("n")
    names = staged.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(qs, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
                      F.col("q2").alias("p75"), "max").orderBy(_column_order(columns))


def missing_values(df: DataFrame) -> DataFrame:
    """Null count and percent (1 decimal) per column, most-missing first; one scan."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__total"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                      for i, c in enumerate(cols)])
    return (agg.select("__total", F.inline(pairs))
               .select("column_name", F.col("missing").cast("long").alias("missing"),
                       F.round(F.try_divide(F.col("missing") * 100.0, F.col("__total")), 1)
                        .alias("pct_missing"))
               .orderBy(F.col("missing").desc(), F.col("column_name").asc()))


def unique_aircraft_by_country(staged: DataFrame, limit: int = 20) -> DataFrame:
    return (staged.filter(F.col("origin_country").isNotNull())
                  .groupBy("origin_country")
                  .agg(F.count_distinct("icao24").alias("unique_aircraft"))
                  .orderBy(F.col("unique_aircraft").desc(), F.col("origin_country").asc())
                  .limit(limit))


def altitude_value_counts(staged: DataFrame) -> DataFrame:
    """Observations per band, as stored and as recomputed from barometric altitude."""
    both = staged.select(F.inline(F.array(
        F.struct(F.lit("stored").alias("source"), F.col("altitude_level").alias("altitude_level")),
        F.struct(F.lit("recomputed").alias("source"),
                 altitude_level("baro_altitude").alias("altitude_level")))))
    return both.groupBy("source", "altitude_level").count()


def speed_altitude_sample(staged: DataFrame, limit: int = 2000, seed: int = 42) -> DataFrame:
    """A uniform sample of exactly min(limit, eligible) rows: the rows with the smallest
    seeded hash of their id, so the choice does not depend on partitioning."""
    eligible = staged.filter(F.col("baro_altitude").isNotNull() & (F.col("velocity_kmh") > 50))
    key = F.xxhash64(F.col("id"), F.lit(seed))
    return (eligible.select("id", "velocity_kmh", "baro_altitude", "altitude_level", "origin_country",
                            key.alias("_k"))
                    .orderBy("_k", "id").limit(limit).drop("_k"))


def _full_histogram(spark: SparkSession, counts: DataFrame, bins: int, width: float) -> DataFrame:
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
                    .select("bin", (F.col("bin") * F.lit(width)).cast("double").alias("bin_start"),
                            F.coalesce("count", F.lit(0)).cast("long").alias("count"))
                    .orderBy("bin"))


def speed_histogram(staged: DataFrame, width: float = 30.0, top: float = 1200.0) -> DataFrame:
    """Speeds in equal bins over [0, top]; the top value joins the last bin; empty bins kept."""
    bins = int(round(top / width))
    v = F.col("velocity_kmh")
    b = F.least(F.floor(v / width), F.lit(bins - 1)).cast("int")
    counts = staged.filter((v >= 0) & (v <= top)).groupBy(b.alias("bin")).count()
    return _full_histogram(staged.sparkSession, counts, bins, width)


def heading_histogram(staged: DataFrame, width: float = 10.0) -> DataFrame:
    """Headings in [0, 360] in 10-degree bins, 360 in the last bin, empty bins kept."""
    bins = int(round(360 / width))
    t = F.col("true_track")
    b = F.least(F.floor(t / width), F.lit(bins - 1)).cast("int")
    counts = staged.filter((t >= 0) & (t <= 360)).groupBy(b.alias("bin")).count()
    return _full_histogram(staged.sparkSession, counts, bins, width)


def observation_feature_columns() -> dict:
    return {
        "baro_altitude": F.col("baro_altitude").cast("double"),
        "velocity_kmh": F.col("velocity_kmh").cast("double"),
        "true_track": F.col("true_track").cast("double"),
        "vertical_rate": F.col("vertical_rate").cast("double"),
        "altitude_log": clipped_log1p("baro_altitude"),
        "velocity_log": clipped_log1p("velocity_kmh"),
        "heading_sin": heading_sin("true_track"),
        "heading_cos": heading_cos("true_track"),
    }


def correlation_matrix(staged: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the eight features, each pair over the
    rows where both are present (one aggregate of co-moments for all pairs). Null when a
    pair has fewer than two rows or no variance; 1 on the defined diagonal."""
    feats = observation_feature_columns()
    names = list(feats)
    x = staged.select(*[c.alias(n) for n, c in feats.items()])
    aggs = []
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    for i, j in pairs:
        a, b = names[i], names[j]
        aggs += [F.regr_sxy(b, a).alias(f"sxy_{i}_{j}"), F.regr_sxx(b, a).alias(f"sxx_{i}_{j}"),
                 F.regr_syy(b, a).alias(f"syy_{i}_{j}"), F.regr_count(b, a).alias(f"n_{i}_{j}")]
    stats = x.agg(*aggs)
    cells = []
    for i, j in pairs:
        sxy, sxx, syy, n = (F.col(f"{p}_{i}_{j}") for p in ("sxy", "sxx", "syy", "n"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        corr = F.when(defined, F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy))
        cells.append(F.struct(F.lit(names[i]).alias("x"), F.lit(names[j]).alias("y"), corr.alias("corr")))
        if i != j:
            cells.append(F.struct(F.lit(names[j]).alias("x"), F.lit(names[i]).alias("y"), corr.alias("corr")))
    return stats.select(F.inline(F.array(*cells)))


def speed_by_status(staged: DataFrame) -> DataFrame:
    """Box statistics of speed per ground status: interpolated quartiles, whiskers at the
    furthest values inside 1.5 × IQR, and the count of values outside."""
    v = staged.filter(F.col("velocity_kmh").between(0, 1200)).select(
        ground_status("on_ground").alias("status"), F.col("velocity_kmh").cast("double").alias("v"))
    q = (exact_quantiles(v, ["v"], [0.25, 0.5, 0.75], ["status"])
         .select("status", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                 F.col("q2").alias("q3")))
    fences = q.select("status", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    # One row per status (three at most), so the fence table is broadcast.
    tagged = v.join(F.broadcast(fences), "status")
    whiskers = (tagged.groupBy("status")
                      .agg(F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
                           F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
                           F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")))
                            .alias("outliers")))
    return (q.join(whiskers, "status")
             .select("status", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                     F.col("outliers").cast("long").alias("outliers")))


def feature_summary(staged: DataFrame, digits: int = 3) -> DataFrame:
    """Count, mean, sample std, min and max of the eight observation features."""
    feats = observation_feature_columns()
    order = ["velocity_kmh", "velocity_log", "baro_altitude", "altitude_log", "vertical_rate",
             "true_track", "heading_sin", "heading_cos"]
    x = staged.select(F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), feats[n].alias("v"))
                                         for n in order])))
    agg = x.groupBy("feature").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                   F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                   F.max("v").alias("max"))

    def r(c: str):
        return F.round(F.col(c), digits)

    return agg.select("feature", F.col("count").cast("long").alias("count"), r("mean").alias("mean"),
                      F.when(F.col("count") >= 2, r("std")).alias("std"), r("min").alias("min"),
                      r("max").alias("max"))


def speed_altitude_density(rollup: DataFrame, bins: int = 40) -> DataFrame:
    """Count grid of mean speed against mean altitude over airborne rows; the greatest
    value of each axis goes into the last bin."""
    rows = rollup.filter((F.col("avg_velocity_kmh") > 50) & (F.col("avg_altitude") > 100))
    x0, x1, y0, y1 = rows.agg(F.min("avg_velocity_kmh"), F.max("avg_velocity_kmh"),
                              F.min("avg_altitude"), F.max("avg_altitude")).first()
    if x0 is None:
        return rows.select(F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"), F.lit(0.0).alias("x_low"),
                           F.lit(0.0).alias("y_low"), F.lit(0).cast("long").alias("count")).limit(0)

    def axis(col: str, lo: float, hi: float):
        if hi == lo:
            return F.lit(0), F.lit(lo), 0.0
        width = (hi - lo) / bins
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(hi - lo) * bins), F.lit(bins - 1))
        return b, None, width

    xb, _, xw = axis("avg_velocity_kmh", float(x0), float(x1))
    yb, _, yw = axis("avg_altitude", float(y0), float(y1))
    g = rows.groupBy(xb.cast("int").alias("x_bin"), yb.cast("int").alias("y_bin")).count()
    return g.select("x_bin", "y_bin", (F.lit(float(x0)) + F.col("x_bin") * F.lit(xw)).alias("x_low"),
                    (F.lit(float(y0)) + F.col("y_bin") * F.lit(yw)).alias("y_low"), "count")
