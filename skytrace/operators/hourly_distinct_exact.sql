-- Per event hour over all kept messages: exact distinct aircraft, mean speed and altitude.
WITH m AS (SELECT decode(value) AS t FROM flight_messages WHERE value IS NOT NULL),
o AS (SELECT json_extract_string(t, '$.icao24') AS icao24,
             TRY_CAST(json_extract(t, '$.event_timestamp') AS BIGINT) AS ts,
             round(TRY_CAST(json_extract(t, '$.velocity') AS DOUBLE) * 3.6, 2) AS velocity_kmh,
             TRY_CAST(json_extract(t, '$.baro_altitude') AS DOUBLE) AS baro_altitude
      FROM m WHERE json_valid(t) AND json_type(t) = 'OBJECT')
SELECT to_timestamp(ts - ts % 3600) AS bucket, count(DISTINCT icao24) AS flight_count,
       avg(velocity_kmh) AS avg_velocity, avg(baro_altitude) AS avg_altitude
FROM o WHERE icao24 IS NOT NULL GROUP BY 1
