"""Labels derived from a single observation: speed in km/h, altitude band, region,
speed class and ground status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def velocity_kmh(velocity: Column | str) -> Column:
    """m/s to km/h, rounded to 2 decimals half away from zero; null stays null."""
    return F.round(_col(velocity) * F.lit(3.6), 2)


def altitude_level(baro_altitude: Column | str) -> Column:
    """Altitude band from barometric altitude in metres (the ground flag is not used)."""
    a = _col(baro_altitude)
    return (F.when(a.isNull(), "unknown")
            .when(a <= 0, "ground")
            .when(a < 1000, "low")
            .when(a < 6000, "medium")
            .when(a < 12000, "high")
            .otherwise("very_high"))


def _region(lon: Column, lat: Column, strict: bool) -> Column:
    def inside(x: Column, lo: float, hi: float) -> Column:
        return (x > lo) & (x < hi) if strict else x.between(lo, hi)

    north = inside(lat, 0, 60)
    south = inside(lat, -60, 0)
    return (F.when(lon.isNull() | lat.isNull(), "unknown")
            .when(lat > 60, "arctic")
            .when(lat < -60, "antarctic")
            .when(north & inside(lon, -30, 60), "europe_africa")
            .when(north & inside(lon, 60, 150), "asia_pacific")
            .when(north & inside(lon, -180, -30), "north_america")
            .when(south & inside(lon, -90, -30), "south_america")
            .otherwise("other"))


def flight_region(longitude: Column | str, latitude: Column | str) -> Column:
    """Coarse region, first match wins, box bounds inclusive (the stored label)."""
    return _region(_col(longitude), _col(latitude), strict=False)


def flight_region_strict(longitude: Column | str, latitude: Column | str) -> Column:
    """Region with open boxes: points on a box edge fall to ``other``."""
    return _region(_col(longitude), _col(latitude), strict=True)


def velocity_bin(speed_kmh: Column | str) -> Column:
    """Right-closed speed classes; 0, negatives, null and above 1500 give null."""
    v = _col(speed_kmh)
    return (F.when((v > 0) & (v <= 150), "slow")
            .when((v > 150) & (v <= 350), "medium")
            .when((v > 350) & (v <= 600), "fast")
            .when((v > 600) & (v <= 900), "very_fast")
            .when((v > 900) & (v <= 1500), "supersonic"))


def ground_status(on_ground: Column | str) -> Column:
    """Ground flag as a label: true Ground, false Airborne, null Unknown."""
    g = _col(on_ground)
    return F.when(g.isNull(), "Unknown").when(g, "Ground").otherwise("Airborne")
