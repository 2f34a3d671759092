"""Decoding landed broker messages into typed, enriched flight events.

A message value is UTF-8 JSON with 21 fields. Each field is read by its declared
type; a value of the wrong type becomes null while the rest of the record is kept.
Messages whose value is null or not a JSON object, or whose ``icao24`` is null, are
dropped; an empty ``icao24`` is kept. Speed in km/h, altitude band and region are
recomputed from the message's own values, ignoring what the sender wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.classify import altitude_level, flight_region, velocity_kmh
from skytrace.schemas import BATCH_SECONDS, MESSAGE_DDL, PARSED_COLUMNS
from skytrace.sources.payload import ends_with_object

_CORRUPT = "_corrupt_record"


def batch_id_of(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Replay batch number of a broker timestamp: floor(unix seconds / ``seconds``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / F.lit(seconds)).cast("long")


def _decoded(df: DataFrame) -> DataFrame:
    """Adds ``_text`` (value as text), ``_msg`` (parsed struct) and ``_is_object``.

    The parse sits inside a one-row generator, so the optimizer cannot push the later filters
    below it and copy the parse into each of them. Only records flagged as corrupt (broken
    JSON, a non-object, or a field of the wrong type) are read again to tell them apart.
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(text, f"{MESSAGE_DDL}, {_CORRUPT} STRING",
                         {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    once = F.inline(F.array(F.struct(text.alias("_text"), parsed.alias("_msg"))))
    is_object = F.when(F.col(f"_msg.{_CORRUPT}").isNull(), F.col("_msg").isNotNull()).otherwise(
        F.json_object_keys(F.col("_text")).isNotNull())
    return df.select("*", once).withColumn("_is_object", F.coalesce(is_object & ends_with_object(F.col("_text")), F.lit(False)))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every landed message with its parse outcome: ``outcome`` is kept, broken or unkeyed."""
    d = _decoded(messages)
    outcome = (F.when(~F.col("_is_object"), "broken")
               .when(F.col("_msg.icao24").isNull(), "unkeyed")
               .otherwise("kept"))
    return d.withColumn("outcome", outcome)


def _enriched(d: DataFrame, extra: list[Column]) -> DataFrame:
    def m(name: str) -> Column:
        return F.col(f"_msg.{name}")

    cols = [
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    ] + [m(name).alias(name) for name in PARSED_COLUMNS[3:]]
    out = d.filter(F.col("_is_object") & m("icao24").isNotNull()).select(*cols, *extra)
    return out.withColumns({
        "velocity_kmh": velocity_kmh("velocity"),
        "altitude_level": altitude_level("baro_altitude"),
        "flight_region": flight_region("longitude", "latitude"),
    })


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Kept messages as typed events (broker coordinates plus the 21 fields).

    ``keep`` names extra input columns to carry along (for example ``timestamp`` or
    ``value``), appended after the event columns.
    """
    d = _decoded(messages)
    return _enriched(d, [F.col(c) for c in (keep or [])])


def parse_with_batch(messages: DataFrame, seconds: int = BATCH_SECONDS,
                     keep: list[str] | None = None) -> DataFrame:
    """Kept messages with ``batch_id`` from the broker timestamp."""
    return parse_messages(messages, keep=["timestamp", *(keep or [])]).withColumn(
        "batch_id", batch_id_of("timestamp", seconds))


def batch_record_counts(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per replay batch: messages read, kept, broken (null value or not an object) and unkeyed."""
    c = classify_messages(messages).withColumn("batch_id", batch_id_of("timestamp", seconds))
    return (c.groupBy("batch_id")
             .agg(F.count(F.lit(1)).alias("read"),
                  F.count_if(F.col("outcome") == "kept").alias("kept"),
                  F.count_if(F.col("outcome") == "broken").alias("broken"),
                  F.count_if(F.col("outcome") == "unkeyed").alias("unkeyed")))
