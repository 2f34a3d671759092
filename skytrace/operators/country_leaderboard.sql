-- Countries by summed aircraft-batch appearances over thirty minutes of the country summary.
WITH g AS (
  SELECT origin_country, CAST(sum(flight_count) AS BIGINT) AS flight_count,
         avg(avg_altitude) AS avg_altitude, avg(avg_velocity) AS avg_velocity
  FROM country_summary
  WHERE snapshot_time >= (SELECT max(snapshot_time) FROM country_summary) - INTERVAL 30 MINUTE
    AND origin_country IS NOT NULL
  GROUP BY origin_country)
SELECT CAST(row_number() OVER (ORDER BY flight_count DESC, origin_country ASC) AS INTEGER) AS rank,
       origin_country, flight_count, avg_altitude, avg_velocity
FROM g ORDER BY flight_count DESC, origin_country ASC LIMIT 30
