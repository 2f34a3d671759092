-- Recent located rollup rows for the notebook map.
SELECT id, icao24, callsign, origin_country, longitude, latitude, avg_velocity_kmh, avg_altitude,
       altitude_level, flight_region
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND longitude IS NOT NULL AND latitude IS NOT NULL
ORDER BY id LIMIT 3000
