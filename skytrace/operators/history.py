"""Filling the lasting layers from landed polls that the message topic no longer holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.classify import flight_region
from skytrace.functions.numeric import utc_hour_of_epoch
from skytrace.operators import layers, rollups
from skytrace.schemas import MESSAGE_FIELDS
from skytrace.session import path_exists
from skytrace.sources.sinks import read_partitioned
from skytrace.sources.snapshots import decode_snapshots, lasting_event_id
from skytrace.sources.tables import table_path

#: Tables that the five layers are kept in, under the names that the queries read.
TABLES = {"raw": "raw_messages", "staging": "staged_observations", "rollup": "flight_rollup",
          "country": "country_summary", "hourly": "hourly_partials"}
#: Bits of a batch id below the number of its day.
DIGEST_BITS = 44


def distinct_polls(snapshots: DataFrame) -> DataFrame:
    """One row per poll: of snapshots with the same body, the one with the least id.

    ``batch_id`` is made from the body, so a poll is the same batch whenever and however often it lands.
    Its upper bits are the number of the day that the body names (0 if none), the others a digest.
    """
    day = F.coalesce(F.floor(F.from_json("body", "time BIGINT")["time"] / 86_400), F.lit(0))
    digest = F.shiftleft(F.pmod(day, F.lit(1 << 63 - DIGEST_BITS)), DIGEST_BITS) + F.pmod(F.xxhash64("body"), F.lit(1 << DIGEST_BITS))
    return (snapshots.withColumn("batch_id", digest).groupBy("batch_id", "body")
            .agg(F.min_by("fetched_at", "snapshot_id").alias("fetched_at"), F.min("snapshot_id").alias("snapshot_id")))


def poll_events(snapshots: DataFrame) -> DataFrame:
    """The decoded states of all distinct polls, shaped like parsed messages of one batch a poll.

    The poll's own time stands for the processing time, so look-backs find the history where it
    belongs. The poll stands for the topic and a state's place in it for the offset.
    """
    polls = distinct_polls(snapshots)
    # The batch id identifies a poll better than the snapshot id, which changes when it lands again.
    states = decode_snapshots(polls.select(F.col("batch_id").alias("snapshot_id"), "fetched_at", "body"), event_id=lasting_event_id())
    fields = F.struct(*[F.col(name) for name, _ in MESSAGE_FIELDS])
    return (states.withColumn("flight_region", flight_region("longitude", "latitude"))
            .select(F.concat(F.lit("poll/"), "snapshot_id").alias("kafka_topic"), F.lit(0).alias("kafka_partition"),
                    F.col("state_index").cast("long").alias("kafka_offset"), F.col("snapshot_id").alias("batch_id"),
                    F.to_json(fields, {"ignoreNullFields": "false"}).alias("value"),
                    F.timestamp_seconds("event_timestamp").alias("batch_time"), *[name for name, _ in MESSAGE_FIELDS]))


def backfill_rows(events: DataFrame) -> dict[str, DataFrame]:
    """Rows of the five layers. Their ids come from what identifies a row, so loading it again keeps them."""
    when, times = F.col("batch_time"), events.select("batch_id", "batch_time").distinct()
    rolled, counted = rollups.aircraft_rollup(events).drop("last_updated"), rollups.country_snapshot(events).drop("snapshot_time")
    return {"raw": layers.raw_layer(events, when), "staging": layers.staging_layer(events, when),
            "rollup": rolled.join(times.withColumnRenamed("batch_time", "last_updated"), "batch_id"),
            "country": counted.join(times.withColumnRenamed("batch_time", "snapshot_time"), "batch_id"),
            "hourly": rollups.hourly_counts(events)}


def replace_batches(spark: SparkSession, rows: DataFrame, batches: DataFrame, path: str) -> DataFrame:
    """Write rows to a lasting table partitioned by day, in place of all that it holds of ``batches``, and return the table.

    Only the days of these batches are written anew, with the rows of their other batches.
    """
    day = F.shiftright("batch_id", DIGEST_BITS).alias("day")
    written = rows.select("*", day)
    if path_exists(spark, path):
        held = read_partitioned(spark, path, written.schema)
        written = written.unionByName(held.join(batches.select(day).distinct(), "day", "left_semi").join(batches, "batch_id", "left_anti"))
    (written.hint("rebalance", F.col("day")).sortWithinPartitions("day", "batch_id").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return read_partitioned(spark, path, written.schema).select(*rows.columns)


def backfill(spark: SparkSession, snapshots: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write all polls to the lasting tables below ``target`` and return these.

    Tables are partitioned by day. A poll loaded again replaces its own rows; all other batches stay.
    """
    events = poll_events(snapshots).persist()
    batches = events.select("batch_id").distinct()
    written = {layer: replace_batches(spark, rows, batches, table_path(target, TABLES[layer]))
               for layer, rows in backfill_rows(events).items()}
    events.unpersist()
    return written


def traffic_per_hour(written: dict[str, DataFrame]) -> DataFrame:
    """Polls, observations, aircraft, rollup rows and means per UTC hour, read from the layers."""
    hour = utc_hour_of_epoch("event_timestamp").alias("bucket")
    seen = written["staging"].groupBy(hour).agg(
        F.count_distinct("batch_id").alias("polls"), F.count("*").alias("observations"), F.count_distinct("icao24").alias("aircraft"),
        F.avg("velocity_kmh").alias("avg_velocity"), F.avg("baro_altitude").alias("avg_altitude"))
    rolled = written["rollup"].groupBy(utc_hour_of_epoch(F.unix_seconds("window_start")).alias("bucket")).agg(F.count("*").alias("rollup_rows"))
    return seen.join(rolled, "bucket").select("bucket", "polls", "observations", "aircraft", "rollup_rows", "avg_velocity", "avg_altitude")
