-- Ten countries with the most summed aircraft counts over the last hour.
SELECT origin_country, CAST(sum(flight_count) AS BIGINT) AS total_flights
FROM country_summary
WHERE snapshot_time >= (SELECT max(snapshot_time) FROM country_summary) - INTERVAL 1 HOUR
  AND origin_country IS NOT NULL
GROUP BY origin_country
ORDER BY total_flights DESC, origin_country ASC LIMIT 10
