-- Hourly series from the hourly partials over the last 24 hours before the newest hour plus one.
SELECT date_trunc('hour', bucket) AS hour, CAST(sum(flight_count) AS BIGINT) AS flight_count,
       avg(avg_velocity) AS avg_velocity, avg(avg_altitude) AS avg_altitude
FROM hourly_partials
WHERE bucket >= (SELECT max(bucket) FROM hourly_partials) + INTERVAL 1 HOUR - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
