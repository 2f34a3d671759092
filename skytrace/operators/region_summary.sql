-- Per stored region over thirty minutes, unknown included.
SELECT flight_region, count(DISTINCT icao24) AS flight_count, avg(avg_velocity_kmh) AS avg_velocity,
       avg(avg_altitude) AS avg_altitude
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND flight_region IS NOT NULL
GROUP BY flight_region
