-- Observations per band, stored and recomputed.
SELECT 'stored' AS source, altitude_level, count(*) AS count FROM staged_observations GROUP BY altitude_level
UNION ALL
SELECT 'recomputed', CASE WHEN baro_altitude IS NULL THEN 'unknown' WHEN baro_altitude <= 0 THEN 'ground'
       WHEN baro_altitude < 1000 THEN 'low' WHEN baro_altitude < 6000 THEN 'medium'
       WHEN baro_altitude < 12000 THEN 'high' ELSE 'very_high' END AS altitude_level, count(*)
FROM staged_observations GROUP BY 2
