"""Connected components over an edge table, as alternating star contractions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.session import checkpoint_root, hadoop_path


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut(frame: DataFrame) -> DataFrame:
    """Write a frame as a table in the shared work folder and read it again.

    Later jobs start from the table, also when executors are lost, and the shuffle files that
    made it are freed at once instead of when the driver next collects its garbage.
    """
    return cut_for_now(frame)[0]


def cut_for_now(frame: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``cut``, with a function that removes the table again when nothing reads it any more."""
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/skytrace-llm/{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP, None)
    if before is not None:
        spark.conf.set(CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        if before is not None:
            spark.conf.set(CLEANUP, before)

    def free() -> None:
        folder, files = hadoop_path(spark, path)
        files.delete(folder, True)

    return spark.read.schema(frame.schema).parquet(path), free


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Least reachable node for every node that has an edge to another one.

    Each pass links all neighbours of a node to their least member (first the larger ones,
    then the smaller ones), which keeps at most as many edges as before and halves long
    chains. Only two integers a pass reach the driver. Nodes whose edges all lead to
    themselves or to null are left out. Returns ``node`` and ``component``.
    """
    a, b = F.col(source), F.col(target)
    stars = cut(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    before = _signature(stars)
    while before[0]:
        both = stars.union(stars.select("component", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        larger = (both.join(least, "node").where("near > node")
                  .select(F.col("near").alias("node"), F.least("node", "low").alias("near")).distinct())
        least = larger.groupBy("node").agg(F.min("near").alias("low"))
        smaller = larger.join(least, "node").where("near > low").select(F.col("near").alias("node"), "low")
        stars = cut(smaller.union(least).distinct().toDF("node", "component"))
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())

