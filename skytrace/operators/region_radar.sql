-- Regions without unknown, scaled to the busiest and fastest region.
WITH g AS (
  SELECT flight_region, count(DISTINCT icao24) AS flight_count, avg(avg_velocity_kmh) AS avg_velocity
  FROM flight_rollup
  WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
    AND flight_region IS NOT NULL AND flight_region <> 'unknown'
  GROUP BY flight_region)
SELECT flight_region, flight_count, avg_velocity,
       flight_count * 100.0 / max(flight_count) OVER () AS count_index,
       CASE WHEN max(avg_velocity) OVER () <> 0 THEN avg_velocity / max(avg_velocity) OVER () * 100 END AS speed_index
FROM g
