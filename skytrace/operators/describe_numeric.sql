-- Count, mean, sample std, min, interpolated quartiles and max of six columns, 2 decimals.
WITH l AS (
  SELECT 'longitude' AS column_name, 1 AS o, longitude AS v FROM staged_observations
  UNION ALL SELECT 'latitude', 2, latitude FROM staged_observations
  UNION ALL SELECT 'baro_altitude', 3, baro_altitude FROM staged_observations
  UNION ALL SELECT 'velocity_kmh', 4, velocity_kmh FROM staged_observations
  UNION ALL SELECT 'true_track', 5, true_track FROM staged_observations
  UNION ALL SELECT 'vertical_rate', 6, vertical_rate FROM staged_observations)
SELECT column_name, count(v) AS count, round(avg(v), 2) AS mean,
       CASE WHEN count(v) >= 2 THEN round(stddev_samp(v), 2) END AS std, round(min(v), 2) AS min,
       round(quantile_cont(v, 0.25), 2) AS p25, round(quantile_cont(v, 0.5), 2) AS p50,
       round(quantile_cont(v, 0.75), 2) AS p75, round(max(v), 2) AS max
FROM l GROUP BY column_name, o ORDER BY o
