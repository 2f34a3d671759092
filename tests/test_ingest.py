"""Decoding of messages and snapshots, layers and per-batch aggregates on small built inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F
from skytrace.schemas import MESSAGE_FIELDS, TOPIC_DDL
from skytrace.sources import messages, payload, snapshots

T0 = dt.datetime(2026, 5, 4, 12, 0, 0)


def message(**fields):
    base = {name: None for name, _ in MESSAGE_FIELDS}
    base.update(fields)
    return json.dumps(base)


def topic(spark, values, seconds=None):
    """Broker rows with the given values; made up for the test."""
    rows = []
    for i, v in enumerate(values):
        ts = T0 + dt.timedelta(seconds=(seconds[i] if seconds else 0))
        rows.append((b"k", None if v is None else v.encode(), "flight_stream", i % 3, i, ts, 0))
    return spark.createDataFrame(rows, TOPIC_DDL)


def test_parse_drops_broken_and_unkeyed_and_keeps_empty_address(spark):
    vals = [message(icao24="abc123", velocity=100.0, velocity_kmh=1.0, altitude_level="x",
                    baro_altitude=900.0, longitude=10.0, latitude=50.0, event_timestamp=1),
            '{"icao24": "abc', None, "[1, 2]", message(icao24=None), message(icao24="")]
    got = messages.parse_messages(topic(spark, vals)).orderBy("kafka_offset").collect()
    assert [r.icao24 for r in got] == ["abc123", ""]
    first = got[0]
    assert first.velocity_kmh == 360.0 and first.altitude_level == "low"
    assert first.flight_region == "europe_africa"
    assert got[1].altitude_level == "unknown" and got[1].flight_region == "unknown"


def test_wrong_typed_field_is_null_and_record_kept(spark):
    vals = ['{"icao24": "a1", "velocity": "fast", "baro_altitude": 12.5}']
    got = messages.parse_messages(topic(spark, vals)).collect()
    assert len(got) == 1 and got[0].velocity is None and got[0].baro_altitude == 12.5


def test_batch_record_counts_add_up(spark):
    vals = [message(icao24="a"), "{broken", None, message(icao24=None), message(icao24="b")]
    got = messages.batch_record_counts(topic(spark, vals, [0, 1, 2, 3, 20])).orderBy("batch_id").collect()
    assert [(r.read, r.kept, r.broken, r.unkeyed) for r in got] == [(4, 1, 2, 1), (1, 1, 0, 0)]


def test_payload_lookup_and_search(spark):
    vals = ['{"squawk": "7700", "n": 12.5, "b": true}', '{"squawk": null}', '{"squawk": "77', None]
    df = topic(spark, vals)
    got = [r.field_value for r in payload.payload_field_lookup(df, "squawk").orderBy("kafka_offset").collect()]
    assert got == ["7700", None, None]
    assert [r.field_value for r in payload.payload_field_lookup(df, "n").orderBy("kafka_offset").collect()][0] == "12.5"
    hits = payload.payload_search(df, '"squawk": "7[567]00"').collect()
    assert [h.kafka_offset for h in hits] == [0]


def snaps(spark, bodies):
    rows = [(i, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp, body string")


def test_snapshot_decoding_slots(spark):
    # Invented state vectors covering the odd slot encodings.
    body = json.dumps({"time": 1000, "states": [
        ["abc123", "\tTST101  ", "Norway", 12.7, "99", 10.5, 59.9, 9500.0, 0, "230.25", 45.0, -1.5, None,
         9620.0, "0421", 1, 0],
        ["def456", "  ", "X", "12.7"],
        [None, "skip"],
        [],
        None,
        ["ghi789", "C", "Y", 1, 2, "abc", 1.0, None, True],
    ]})
    df = snaps(spark, [body])
    ev = snapshots.decode_snapshots(df).orderBy("state_index").collect()
    assert [e.state_index for e in ev] == [0, 1, 5]
    a, b, c = ev
    assert a.callsign == "TST101" and a.time_position == 12 and a.last_contact == 99
    assert a.on_ground is False and a.spi is True and a.velocity == 230.25 and a.velocity_kmh == 828.9
    assert a.altitude_level == "high" and a.flight_region == "europe_africa" and a.event_timestamp == 1000
    assert b.callsign == "" and b.time_position is None and b.longitude is None
    assert c.longitude is None and c.on_ground is True and c.key == "ghi789"
    counts = snapshots.snapshot_poll_counts(df).collect()[0]
    assert (counts.total_states, counts.published, counts.skipped) == (6, 3, 3)


def test_snapshot_states_keep_raw_text_and_fall_back_to_fetch_time(spark):
    bodies = [json.dumps({"states": [["a ", 230.25, False, None], None]}), "not json",
              json.dumps({"time": 5, "states": None})]
    got = snapshots.snapshot_states(snaps(spark, bodies)).orderBy("state_index").collect()
    assert len(got) == 2
    assert got[0].state == ["a ", "230.25", "false", None] and got[0].state_length == 4
    assert got[0].poll_time == int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    assert got[1].state is None and got[1].state_length is None


def test_published_message_is_keyed_json_with_nulls(spark):
    body = json.dumps({"time": 1, "states": [["", "C", "Z", 1, 2, None, None, None, False, 1.0, 0, 0, None,
                                              None, None, False, 0]]})
    ev = snapshots.decode_snapshots(snaps(spark, [body]))
    m = snapshots.to_messages(ev).collect()[0]
    assert m.key == b"unknown"
    obj = json.loads(m.value.decode())
    assert list(obj) == [n for n, _ in MESSAGE_FIELDS] and obj["longitude"] is None


def test_published_messages_parse_back(spark):
    body = json.dumps({"time": 7, "states": [["abc", "C", "Z", 1, 2, 3.0, 4.0, 500.0, False, 10.0, 0, 0, None,
                                              None, None, False, 0]]})
    ev = snapshots.decode_snapshots(snaps(spark, [body]))
    m = snapshots.to_messages(ev).select("key", "value", F.lit("flight_stream").alias("topic"),
                                         F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    back = messages.parse_messages(m).collect()[0]
    assert back.icao24 == "abc" and back.velocity_kmh == 36.0 and back.event_timestamp == 7
