-- Count, mean, sample std, min and max of eight observation features, 3 decimals.
WITH x AS (SELECT velocity_kmh, baro_altitude, vertical_rate, true_track,
                  CASE WHEN velocity_kmh IS NULL THEN NULL ELSE ln(1 + greatest(velocity_kmh, 0)) END AS velocity_log,
                  CASE WHEN baro_altitude IS NULL THEN NULL ELSE ln(1 + greatest(baro_altitude, 0)) END AS altitude_log,
                  sin(radians(coalesce(true_track, 0))) AS heading_sin, cos(radians(coalesce(true_track, 0))) AS heading_cos
           FROM staged_observations),
l AS (UNPIVOT x ON COLUMNS(*) INTO NAME feature VALUE v)
SELECT feature, count(v) AS count, round(avg(v), 3) AS mean,
       CASE WHEN count(v) >= 2 THEN round(stddev_samp(v), 3) END AS std, round(min(v), 3) AS min, round(max(v), 3) AS max
FROM l GROUP BY feature
