-- Countries seen in the last thirty minutes.
SELECT DISTINCT origin_country FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND origin_country IS NOT NULL
ORDER BY origin_country
