-- Kept messages decoded against the 21-field schema, with speed, band and region recomputed.
WITH m AS (
  SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset, decode(value) AS t
  FROM flight_messages WHERE value IS NOT NULL),
o AS (SELECT * FROM m WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
f AS (
  SELECT kafka_topic, kafka_partition, kafka_offset,
    json_extract_string(t, '$.event_id') AS event_id, json_extract_string(t, '$.icao24') AS icao24,
    json_extract_string(t, '$.callsign') AS callsign, json_extract_string(t, '$.origin_country') AS origin_country,
    TRY_CAST(json_extract(t, '$.time_position') AS BIGINT) AS time_position,
    TRY_CAST(json_extract(t, '$.last_contact') AS BIGINT) AS last_contact,
    TRY_CAST(json_extract(t, '$.longitude') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract(t, '$.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract(t, '$.baro_altitude') AS DOUBLE) AS baro_altitude,
    TRY_CAST(json_extract(t, '$.geo_altitude') AS DOUBLE) AS geo_altitude,
    TRY_CAST(json_extract(t, '$.on_ground') AS BOOLEAN) AS on_ground,
    TRY_CAST(json_extract(t, '$.velocity') AS DOUBLE) AS velocity,
    TRY_CAST(json_extract(t, '$.true_track') AS DOUBLE) AS true_track,
    TRY_CAST(json_extract(t, '$.vertical_rate') AS DOUBLE) AS vertical_rate,
    json_extract_string(t, '$.squawk') AS squawk,
    TRY_CAST(json_extract(t, '$.spi') AS BOOLEAN) AS spi,
    TRY_CAST(json_extract(t, '$.position_source') AS BIGINT) AS position_source,
    TRY_CAST(json_extract(t, '$.event_timestamp') AS BIGINT) AS event_timestamp
  FROM o)
SELECT kafka_topic, kafka_partition, kafka_offset, event_id, icao24, callsign, origin_country, time_position,
  last_contact, longitude, latitude, baro_altitude, geo_altitude, on_ground, velocity,
  round(velocity * 3.6, 2) AS velocity_kmh, true_track, vertical_rate, squawk, spi, position_source,
  CASE WHEN baro_altitude IS NULL THEN 'unknown' WHEN baro_altitude <= 0 THEN 'ground' WHEN baro_altitude < 1000 THEN 'low'
       WHEN baro_altitude < 6000 THEN 'medium' WHEN baro_altitude < 12000 THEN 'high' ELSE 'very_high' END AS altitude_level,
  CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'unknown' WHEN latitude > 60 THEN 'arctic' WHEN latitude < -60 THEN 'antarctic'
       WHEN latitude BETWEEN 0 AND 60 AND longitude BETWEEN -30 AND 60 THEN 'europe_africa'
       WHEN latitude BETWEEN 0 AND 60 AND longitude BETWEEN 60 AND 150 THEN 'asia_pacific'
       WHEN latitude BETWEEN 0 AND 60 AND longitude BETWEEN -180 AND -30 THEN 'north_america'
       WHEN latitude BETWEEN -60 AND 0 AND longitude BETWEEN -90 AND -30 THEN 'south_america' ELSE 'other' END AS flight_region,
  event_timestamp
FROM f WHERE icao24 IS NOT NULL
