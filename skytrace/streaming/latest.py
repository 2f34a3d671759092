"""One lasting row per aircraft with its latest known position and state."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.session import hadoop_path
from skytrace.sources.messages import parse_messages

FIELDS = ["callsign", "origin_country", "longitude", "latitude", "baro_altitude", "velocity_kmh", "on_ground"]
#: The order in which values are newer; a missing event time is the oldest.
VERSION = ["event_timestamp", "kafka_partition", "kafka_offset", "kafka_topic"]


def newest_values(messages: DataFrame) -> DataFrame:
    """Per aircraft, each field's newest value that is not null, with its version."""
    def newest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct(*VERSION, F.col(name).alias("value")))).alias(name)

    return messages.where("icao24 != ''").groupBy("icao24").agg(*map(newest, FIELDS), F.max("event_timestamp").alias("last_seen"))


def _stored(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    """The newest version of the table that was written in full, and its number."""
    pattern, files = hadoop_path(spark, f"{table}/version=*/_SUCCESS")
    names = [found.getPath().getParent().getName() for found in files.globStatus(pattern) or []]
    number, name = max(((int(n.split("=")[1].split("-")[0]), n) for n in names), default=(0, None))
    return (spark.read.parquet(f"{table}/{name}") if name else None), number


def upsert_latest(spark: SparkSession, messages: DataFrame, table: str) -> str:
    """Merge landed messages into the table and return the folder of its new version.

    Every field keeps the version it came with, and the greater version stays. So late, repeated
    and reordered messages lead to the same table, and a micro-batch may run again at any time.
    Each merge writes a folder of its own, so an interrupted one leaves the table as it was. Its
    size follows the number of aircraft, not that of messages.
    """
    new = newest_values(parse_messages(messages))
    rows, number = _stored(spark, table)
    if rows is not None:
        new = rows.unionByName(new).groupBy("icao24").agg(*[F.max(c).alias(c) for c in [*FIELDS, "last_seen"]])
    folder = f"{table}/version={number + 1}-{uuid.uuid4().hex}"
    new.write.parquet(folder)
    return folder


def start_latest(spark: SparkSession, messages: DataFrame, table: str, checkpoint_dir: str, trigger: dict | None = None):
    """Keep the table up to date from a stream of broker messages.

    The stream removes the versions that it wrote itself, all but the last two, so that readers can finish.
    """
    written = []

    def update(batch: DataFrame, _: int) -> None:
        written.append(upsert_latest(spark, batch, table))
        if len(written) > 2:
            folder, files = hadoop_path(spark, written.pop(0))
            files.delete(folder, True)

    return (messages.writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"processingTime": "15 seconds"})).start())


def aircraft_latest(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows: each aircraft with its newest values."""
    rows, _ = _stored(spark, table)
    if rows is None:
        rows = newest_values(parse_messages(spark.createDataFrame([], "value binary, topic string, partition int, offset bigint")))
    return rows.select("icao24", *[F.col(f"{c}.value").alias(c) for c in FIELDS], F.timestamp_seconds("last_seen").alias("last_seen"))
