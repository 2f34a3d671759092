"""Landed poll snapshots: ``{"time": epoch s, "states": [[17 slots], ...]}``.

Bodies are parsed once into Spark's VARIANT type, so each slot keeps its JSON type:
doubles accept numbers or numeric text, integers accept numbers (truncated toward
zero) but not fractional text, text slots are stripped of surrounding white space,
flags are true for true or a non-zero number. A short array, a null slot or an
unconvertible value gives null; no bad state or snapshot fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.classify import altitude_level, flight_region_strict, velocity_kmh
from skytrace.schemas import MESSAGE_FIELDS
from skytrace.sources.payload import is_one_object, numbers_as_text

# Slot number of each decoded field in a state vector (slot 12, sensors, is ignored).
STATE_SLOTS = {
    "icao24": 0, "callsign": 1, "origin_country": 2, "time_position": 3, "last_contact": 4,
    "longitude": 5, "latitude": 6, "baro_altitude": 7, "on_ground": 8, "velocity": 9,
    "true_track": 10, "vertical_rate": 11, "geo_altitude": 13, "squawk": 14, "spi": 15,
    "position_source": 16,
}

_TEXT_SLOTS = {"icao24", "callsign", "origin_country", "squawk"}
_LONG_SLOTS = {"time_position", "last_contact", "position_source"}
_FLAG_SLOTS = {"on_ground", "spi"}

# Python-style white space, including tabs and Unicode spaces, at either end.
_STRIP = r"(?U)^\s+|\s+$"


def _poll_time(time_col: Column) -> Column:
    return F.coalesce(time_col, F.unix_seconds(F.col("fetched_at")))


def _parsed(snapshots: DataFrame, element_type: str) -> DataFrame:
    body = F.from_json(F.col("body"), f"time BIGINT, states ARRAY<ARRAY<{element_type}>>")
    return (snapshots
            .withColumn("_valid", is_one_object(F.col("body")))
            .withColumn("_body", body))


def snapshot_states(snapshots: DataFrame) -> DataFrame:
    """One row per element of ``states``, slots kept as raw text.

    A JSON string slot keeps its characters; a number or boolean becomes its JSON text;
    a null element gives a null state. Invalid bodies and null, absent or empty
    ``states`` give no rows.
    """
    slots = F.from_json(numbers_as_text(F.col("body")), "states ARRAY<ARRAY<STRING>>")
    p = _parsed(snapshots, "STRING").filter(F.col("_valid")).withColumn("_slots", slots)
    return (p.select("snapshot_id", _poll_time(F.col("_body.time")).alias("poll_time"),
                     F.posexplode(F.col("_slots.states")).alias("state_index", "state"))
             .select("snapshot_id", F.col("state_index").cast("int"), "poll_time", "state",
                     F.size("state").cast("int").alias("_n"))
             .withColumn("state_length", F.when(F.col("state").isNotNull(), F.col("_n")))
             .drop("_n"))


def _slot(state: Column, index: int) -> Column:
    return F.get(state, index)


def _typed_slot(state: Column, name: str, kind: str) -> Column:
    v = _slot(state, STATE_SLOTS[name])
    if name in _TEXT_SLOTS:
        return F.regexp_replace(F.try_variant_get(v, "$", "string"), _STRIP, "")
    if name in _LONG_SLOTS:
        return F.try_variant_get(v, "$", "bigint")
    if name in _FLAG_SLOTS:
        is_text = F.schema_of_variant(v) == F.lit("STRING")
        return F.when(~is_text, F.try_variant_get(v, "$", "boolean"))
    return F.try_variant_get(v, "$", kind.lower())


def _decoded_states(snapshots: DataFrame) -> DataFrame:
    """Every state element with its poll time and a usable flag."""
    p = _parsed(snapshots, "VARIANT").filter(F.col("_valid"))
    e = p.select("snapshot_id", _poll_time(F.col("_body.time")).alias("event_timestamp"),
                 F.posexplode(F.col("_body.states")).alias("state_index", "state"))
    first = _slot(F.col("state"), 0)
    usable = (F.col("state").isNotNull() & (F.size("state") > 0)
              & first.isNotNull() & ~F.is_variant_null(first))
    return e.withColumn("usable", F.coalesce(usable, F.lit(False)))


def lasting_event_id() -> Column:
    """An id in UUID form from a state's snapshot and place, the same whenever it is decoded."""
    digest = F.sha2(F.concat_ws(":", "snapshot_id", "state_index"), 256)
    return F.regexp_replace(F.left(digest, F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def decode_snapshots(snapshots: DataFrame, id_column: str = "event_id", event_id: Column | None = None) -> DataFrame:
    """One flight event per usable state (not null, not empty, slot 0 not null).

    ``event_timestamp`` is the poll ``time``, else the floor of ``fetched_at``.
    ``event_id`` is a fresh unique id unless given; region labels use the open boxes.
    """
    s = _decoded_states(snapshots).filter("usable")
    st = F.col("state")
    fields = {}
    for name, kind in MESSAGE_FIELDS:
        if name in STATE_SLOTS:
            fields[name] = _typed_slot(st, name, kind)
    out = s.select("snapshot_id", F.col("state_index").cast("int").alias("state_index"),
                   "event_timestamp", *[c.alias(n) for n, c in fields.items()])
    out = out.withColumns({
        "velocity_kmh": velocity_kmh("velocity"),
        "altitude_level": altitude_level("baro_altitude"),
        "flight_region": flight_region_strict("longitude", "latitude"),
        id_column: F.expr("uuid()") if event_id is None else event_id,
        "key": F.when(F.col("icao24") == "", "unknown").otherwise(F.col("icao24")),
    })
    ordered = [name for name, _ in MESSAGE_FIELDS]
    return out.select("snapshot_id", "state_index", "key", *ordered)


def snapshot_poll_counts(snapshots: DataFrame) -> DataFrame:
    """Per valid snapshot: states received, published and skipped (null, empty or no address)."""
    p = _parsed(snapshots, "VARIANT").filter(F.col("_valid"))
    states = F.coalesce(F.col("_body.states"), F.array().cast("array<array<variant>>"))

    def skipped(x: Column) -> Column:
        first = F.get(x, 0)
        return x.isNull() | (F.size(x) == 0) | first.isNull() | F.is_variant_null(first)

    total = F.size(states)
    n_skipped = F.size(F.filter(states, skipped))
    return (p.select("snapshot_id", _poll_time(F.col("_body.time")).alias("poll_time"),
                     total.cast("int").alias("total_states"),
                     n_skipped.cast("int").alias("skipped"))
             .select("snapshot_id", "poll_time", "total_states",
                     (F.col("total_states") - F.col("skipped")).cast("int").alias("published"),
                     "skipped"))


def to_messages(events: DataFrame) -> DataFrame:
    """Keyed broker messages: key is the UTF-8 address (``unknown`` when empty) and the
    value is the UTF-8 JSON of the 21 fields with null fields written out."""
    fields = [F.col(name) for name, _ in MESSAGE_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return events.select(F.encode(F.col("key"), "UTF-8").alias("key"),
                         F.encode(value, "UTF-8").alias("value"), "snapshot_id", "state_index")


def read_messages(messages: DataFrame) -> DataFrame:
    """Published messages as events again, with ``snapshot_id`` and ``state_index``."""
    event = F.from_json(F.col("value").cast("string"), ", ".join(f"{name} {kind}" for name, kind in MESSAGE_FIELDS))
    return (messages.select("snapshot_id", "state_index", F.col("key").cast("string").alias("key"), event.alias("event"))
            .select("snapshot_id", "state_index", "key", *[F.col(f"event.{name}") for name, _ in MESSAGE_FIELDS]))
