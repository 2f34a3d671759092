-- Newest located rollup rows of the last fifteen minutes.
SELECT id, icao24, callsign, origin_country, longitude, latitude, baro_altitude, avg_velocity_kmh,
       altitude_level, flight_region, cluster_id, anomaly_score, last_updated
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 15 MINUTE
  AND longitude IS NOT NULL AND latitude IS NOT NULL
ORDER BY last_updated DESC, id ASC
LIMIT 2000
