-- Located points of the last thirty minutes weighted by mean speed.
SELECT id, longitude, latitude, avg_velocity_kmh AS weight FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND longitude IS NOT NULL AND latitude IS NOT NULL
ORDER BY id LIMIT 3000
