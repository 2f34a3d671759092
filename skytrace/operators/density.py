"""A smooth map of traffic density, as a heat map draws it."""

from __future__ import annotations

from math import ceil, exp, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smoothed_density(points: DataFrame, cell: float = 0.25, radius: int = 8) -> DataFrame:
    """Spread the weight of located points over the cells around theirs.

    ``points`` has longitude, latitude and weight. A cell gets a share that falls with its
    distance as a normal curve does; the shares of a point add up to 1. Columns go on across the
    180th meridian; beyond the poles there are no cells, and the others get more. Points are
    added up by cell before they are spread, so the work follows the number of cells.
    """
    top, bottom = ceil(90 / cell) - 1, floor(-90 / cell)
    west, columns = floor(-180 / cell), ceil(180 / cell) - floor(-180 / cell)
    held = (points.where("longitude between -180 and 180 and latitude between -90 and 90")
            .groupBy(F.floor(F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude")) / cell).alias("column"),
                     F.least(F.floor(F.col("latitude") / cell), F.lit(top)).alias("row"))
            .agg(F.count("*").alias("points"), F.sum("weight").alias("weight")))
    reach = range(-radius, radius + 1)
    shares = [(dx, dy, exp(-4.5 * (dx * dx + dy * dy) / max(radius, 1) ** 2)) for dy in reach for dx in reach if dx * dx + dy * dy <= radius * radius]
    stencil = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(share).alias("share")) for dx, dy, share in shares])
    inside = F.filter(stencil, lambda s: (F.col("row") + s["dy"]).between(bottom, top))
    spread = (held.withColumn("inside", inside)
              .withColumn("total", F.aggregate("inside", F.lit(0.0), lambda total, s: total + s["share"]))
              .select("column", "row", "points", "weight", "total", F.inline("inside")))
    centre = (F.col("dx") == 0) & (F.col("dy") == 0)
    return (spread.groupBy((F.pmod(F.col("column") + F.col("dx") - west, F.lit(columns)) + west).alias("column"), (F.col("row") + F.col("dy")).alias("row"))
            .agg(F.sum(F.when(centre, F.col("points")).otherwise(0)).alias("points"), F.sum(F.col("weight") * F.col("share") / F.col("total")).alias("density"))
            .select((F.col("column") * F.lit(cell)).cast("double").alias("cell_lon"), (F.col("row") * F.lit(cell)).cast("double").alias("cell_lat"), "points", "density"))
