-- Null count and percent per column of the staged observations.
WITH c AS (SELECT count(*) AS total,
  count(*) - count(id) AS id, count(*) - count(event_id) AS event_id, count(*) - count(raw_id) AS raw_id,
  count(*) - count(batch_id) AS batch_id, count(*) - count(icao24) AS icao24, count(*) - count(callsign) AS callsign,
  count(*) - count(origin_country) AS origin_country, count(*) - count(longitude) AS longitude,
  count(*) - count(latitude) AS latitude, count(*) - count(baro_altitude) AS baro_altitude,
  count(*) - count(geo_altitude) AS geo_altitude, count(*) - count(velocity) AS velocity,
  count(*) - count(velocity_kmh) AS velocity_kmh, count(*) - count(true_track) AS true_track,
  count(*) - count(vertical_rate) AS vertical_rate, count(*) - count(on_ground) AS on_ground,
  count(*) - count(squawk) AS squawk, count(*) - count(spi) AS spi, count(*) - count(position_source) AS position_source,
  count(*) - count(altitude_level) AS altitude_level, count(*) - count(flight_region) AS flight_region,
  count(*) - count(time_position) AS time_position, count(*) - count(last_contact) AS last_contact,
  count(*) - count(ingested_at) AS ingested_at, count(*) - count(is_valid) AS is_valid,
  count(*) - count(validation_note) AS validation_note
  FROM staged_observations),
u AS (UNPIVOT (SELECT * EXCLUDE (total) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, CAST(missing AS BIGINT) AS missing,
       round(missing * 100.0 / (SELECT total FROM c), 1) AS pct_missing
FROM u ORDER BY missing DESC, column_name ASC
