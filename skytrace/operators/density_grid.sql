-- Speed-weighted counts on a one-degree grid over thirty minutes.
SELECT CAST(floor(longitude / 1.0) * 1.0 AS DOUBLE) AS cell_lon, CAST(floor(latitude / 1.0) * 1.0 AS DOUBLE) AS cell_lat,
       count(*) AS points, sum(coalesce(avg_velocity_kmh, 1.0)) AS weight
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND longitude IS NOT NULL AND latitude IS NOT NULL
GROUP BY 1, 2
