"""Schemas declared once: the broker message, the decoded event and the stored layers."""

from __future__ import annotations

# The 21 fields of a flight message value, in wire order, with their Spark types.
MESSAGE_FIELDS: list[tuple[str, str]] = [
    ("event_id", "STRING"),
    ("icao24", "STRING"),
    ("callsign", "STRING"),
    ("origin_country", "STRING"),
    ("time_position", "BIGINT"),
    ("last_contact", "BIGINT"),
    ("longitude", "DOUBLE"),
    ("latitude", "DOUBLE"),
    ("baro_altitude", "DOUBLE"),
    ("geo_altitude", "DOUBLE"),
    ("on_ground", "BOOLEAN"),
    ("velocity", "DOUBLE"),
    ("velocity_kmh", "DOUBLE"),
    ("true_track", "DOUBLE"),
    ("vertical_rate", "DOUBLE"),
    ("squawk", "STRING"),
    ("spi", "BOOLEAN"),
    ("position_source", "BIGINT"),
    ("altitude_level", "STRING"),
    ("flight_region", "STRING"),
    ("event_timestamp", "BIGINT"),
]

MESSAGE_DDL = ", ".join(f"{name} {kind}" for name, kind in MESSAGE_FIELDS)

# Landed broker topic: the columns a Kafka source yields.
TOPIC_DDL = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
             "timestamp TIMESTAMP, timestamp_type INT")

BROKER_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset"]

# Parsed message: broker coordinates then the 21 fields (event_timestamp last).
PARSED_COLUMNS = BROKER_COLUMNS + [
    "event_id", "icao24", "callsign", "origin_country", "time_position", "last_contact",
    "longitude", "latitude", "baro_altitude", "geo_altitude", "on_ground", "velocity",
    "velocity_kmh", "true_track", "vertical_rate", "squawk", "spi", "position_source",
    "altitude_level", "flight_region", "event_timestamp",
]

STAGING_COLUMNS = [
    "event_id", "batch_id", "icao24", "callsign", "origin_country", "longitude", "latitude",
    "baro_altitude", "geo_altitude", "velocity", "velocity_kmh", "true_track", "vertical_rate",
    "on_ground", "squawk", "spi", "position_source", "altitude_level", "flight_region",
    "time_position", "last_contact", "event_timestamp", "ingested_at", "is_valid",
    "validation_note",
]

RAW_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "batch_id", "event_id",
               "payload", "received_at"]

ROLLUP_KEYS = ["batch_id", "icao24", "callsign", "origin_country", "altitude_level",
               "flight_region"]

ROLLUP_COLUMNS = ROLLUP_KEYS + [
    "longitude", "latitude", "baro_altitude", "avg_velocity_kmh", "max_velocity_kmh",
    "avg_altitude", "max_altitude", "avg_vertical_rate", "observation_count",
    "on_ground_count", "predicted_velocity", "anomaly_score", "cluster_id", "window_start",
    "window_end", "last_updated",
]

COUNTRY_COLUMNS = ["batch_id", "origin_country", "flight_count", "avg_altitude",
                   "avg_velocity", "snapshot_time"]

HOURLY_COLUMNS = ["batch_id", "bucket", "flight_count", "avg_velocity", "avg_altitude"]

# Model feature lists, bound by name.
VELOCITY_FEATURES = ["baro_altitude", "true_track", "vertical_rate", "on_ground_ratio"]
VELOCITY_TARGET = "avg_velocity_kmh"
CLUSTER_FEATURES = ["avg_velocity_kmh", "avg_altitude", "avg_vertical_rate", "observation_count"]
ANOMALY_FEATURES = ["avg_velocity_kmh", "avg_altitude", "avg_vertical_rate",
                    "max_velocity_kmh", "max_altitude"]

# Seconds of broker time per replayed micro-batch.
BATCH_SECONDS = 15
