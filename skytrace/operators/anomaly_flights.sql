-- The most anomalous recent rollup rows at or above 0.7.
SELECT id, icao24, callsign, origin_country, longitude, latitude, avg_velocity_kmh, avg_altitude, anomaly_score
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND anomaly_score >= 0.7
ORDER BY anomaly_score DESC, id ASC LIMIT 50
