"""Values that must come through as they were written, and clocks that must agree."""

import datetime as dt
from skytrace.plans import dashboard, serving
from skytrace.schemas import TOPIC_DDL
from skytrace.sources.messages import parse_messages
from skytrace.sources.payload import payload_field_lookup
from skytrace.sources.snapshots import snapshot_states

NOW = dt.datetime(2026, 5, 4, 12)


def messages(spark, values):
    """Made-up messages, one for each value."""
    return spark.createDataFrame([(b"k", v.encode(), "t", 0, k, NOW, 0) for k, v in enumerate(values)], TOPIC_DDL)


def test_numbers_keep_their_spelling(spark):
    body = '{"time": 5, "states": [["a1, 2", 1.50, 1e3, 10058400.0, true, null, "x\\"-7", -0.10]]}'
    snapshots = spark.createDataFrame([(1, NOW, body)], "snapshot_id long, fetched_at timestamp, body string")
    row = snapshot_states(snapshots).first()
    assert row["state"] == ["a1, 2", "1.50", "1e3", "10058400.0", "true", None, 'x"-7', "-0.10"]
    assert row["poll_time"] == 5
    found = payload_field_lookup(messages(spark, ['{"v": 1.50}', '{"v": "a 1"}', '{"v": 1e3}', '{"w": 1}', "{"]), "v")
    assert [r[0] for r in found.orderBy("kafka_offset").select("field_value").collect()] == ["1.50", "a 1", "1e3", None, None]


def test_text_behind_an_object_breaks_the_message(spark):
    kept = parse_messages(messages(spark, ['{"icao24": "a"}', '{"icao24": "b"} trailing', '{"icao24": "c"} \n', '["icao24"]']))
    assert sorted(r["icao24"] for r in kept.collect()) == ["a", "c"]


def test_dashboard_and_live_summary_follow_one_clock(spark, tiny):
    old = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
    rows = dashboard.dashboard_refresh(spark, tiny, as_of=old).where("dataset = 'time_series'").collect()
    assert rows and all('"2026-05-04' in r["row"] for r in rows)
    live = serving.live_summary(spark, tiny).first()["active_flights"]
    assert 0 < live < 20
