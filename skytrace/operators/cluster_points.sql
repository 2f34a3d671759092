-- Recent rollup rows carrying a cluster label.
SELECT id, icao24, callsign, longitude, latitude, avg_velocity_kmh, avg_altitude, cluster_id,
       anomaly_score, predicted_velocity
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND cluster_id IS NOT NULL AND longitude IS NOT NULL
ORDER BY id LIMIT 1000
