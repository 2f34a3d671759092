"""Boundary cases of the column expressions, worked by hand."""

import math

from pyspark.sql import functions as F

from skytrace.functions.classify import (
    altitude_level,
    flight_region,
    flight_region_strict,
    ground_status,
    velocity_bin,
    velocity_kmh,
)
from skytrace.functions.numeric import clipped_log1p, safe_ratio


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_altitude_bands(spark):
    rows = [(None,), (-5.0,), (0.0,), (0.1,), (999.9,), (1000.0,), (6000.0,), (12000.0,)]
    got = values(spark, rows, "a double", altitude_level("a"))
    assert got == ["unknown", "ground", "ground", "low", "low", "medium", "high", "very_high"]


def test_regions_closed_boxes(spark):
    rows = [(60.0, 30.0), (-30.0, 30.0), (10.0, 60.0), (0.0, 0.0), (150.0, 30.0), (-60.0, 0.0),
            (-180.0, 30.0), (-60.0, -60.0)]
    got = values(spark, rows, "lon double, lat double", flight_region("lon", "lat"))
    assert got == ["europe_africa"] * 4 + ["asia_pacific", "north_america", "north_america",
                                           "south_america"]


def test_regions_open_boxes_put_edges_in_other(spark):
    rows = [(60.0, 30.0), (-30.0, 30.0), (10.0, 60.0), (0.0, 0.0), (150.0, 30.0), (-60.0, 0.0),
            (-180.0, 30.0), (-60.0, -60.0)]
    got = values(spark, rows, "lon double, lat double", flight_region_strict("lon", "lat"))
    assert got == ["other"] * 8


def test_regions_poles_unknown_and_other(spark):
    rows = [(10.0, 60.1), (0.0, -61.0), (151.0, -34.0), (None, 70.0)]
    for expr in (flight_region("lon", "lat"), flight_region_strict("lon", "lat")):
        got = values(spark, rows, "lon double, lat double", expr)
        assert got == ["arctic", "antarctic", "other", "unknown"]


def test_velocity_kmh_rounds_half_away_from_zero(spark):
    got = values(spark, [(230.25,), (None,), (0.125 / 3.6,)], "v double", velocity_kmh("v"))
    assert got[0] == 828.9 and got[1] is None


def test_speed_classes_are_right_closed(spark):
    rows = [(0.0,), (150.0,), (150.01,), (1500.0,), (1501.0,), (None,), (-3.0,)]
    got = values(spark, rows, "v double", velocity_bin("v"))
    assert got == [None, "slow", "medium", "supersonic", None, None, None]


def test_ground_status(spark):
    got = values(spark, [(True,), (False,), (None,)], "g boolean", ground_status("g"))
    assert got == ["Ground", "Airborne", "Unknown"]


def test_log_and_ratio_guards(spark):
    got = values(spark, [(-10.0,), (None,), (math.e - 1,)], "a double", clipped_log1p("a"))
    assert got[0] == 0.0 and got[1] is None and abs(got[2] - 1.0) < 1e-12
    got = values(spark, [(3, 0), (None, 4), (1, 4)], "g int, n int", safe_ratio("g", "n"))
    assert got == [0.0, 0.0, 0.25]


def test_heading_null_is_zero_degrees(spark):
    from skytrace.functions.numeric import heading_cos, heading_sin

    df = spark.createDataFrame([(None,), (90.0,)], "t double")
    rows = df.select(heading_sin("t").alias("s"), heading_cos("t").alias("c")).collect()
    assert rows[0]["s"] == 0.0 and rows[0]["c"] == 1.0
    assert abs(rows[1]["s"] - 1.0) < 1e-12


def test_round_is_spark_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(F.round("x", 2)).collect()]
    assert got == [0.13, -0.13]
