-- Rollup rows per stored band over thirty minutes with each band's share.
WITH g AS (
  SELECT altitude_level, count(*) AS count FROM flight_rollup
  WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
    AND altitude_level IS NOT NULL
  GROUP BY altitude_level)
SELECT altitude_level, count, count * 100.0 / sum(count) OVER () AS share FROM g
