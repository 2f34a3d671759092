-- Live-map rows with display defaults for missing values.
SELECT id, icao24, coalesce(callsign, 'N/A') AS callsign, coalesce(origin_country, 'Unknown') AS origin_country,
       longitude, latitude, coalesce(baro_altitude, 0.0) AS baro_altitude,
       coalesce(avg_velocity_kmh, 0.0) AS avg_velocity_kmh, altitude_level, flight_region
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 15 MINUTE
  AND longitude IS NOT NULL AND latitude IS NOT NULL
ORDER BY last_updated DESC, id ASC
LIMIT 2000
