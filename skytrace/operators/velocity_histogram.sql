-- Mean speeds in 50 km/h bins over thirty minutes.
SELECT CAST(floor(avg_velocity_kmh / 50) * 50 AS DOUBLE) AS velocity_bucket, count(*) AS count
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND avg_velocity_kmh > 0
GROUP BY 1 ORDER BY 1
