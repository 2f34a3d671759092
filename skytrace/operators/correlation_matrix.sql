-- Pearson correlation of every ordered pair of eight observation features over pairwise-complete rows.
WITH x AS (
  SELECT baro_altitude, velocity_kmh, true_track, vertical_rate,
         CASE WHEN baro_altitude IS NULL THEN NULL ELSE ln(1 + greatest(baro_altitude, 0)) END AS altitude_log,
         CASE WHEN velocity_kmh IS NULL THEN NULL ELSE ln(1 + greatest(velocity_kmh, 0)) END AS velocity_log,
         sin(radians(coalesce(true_track, 0))) AS heading_sin, cos(radians(coalesce(true_track, 0))) AS heading_cos,
         row_number() OVER () AS rid
  FROM staged_observations),
l AS (UNPIVOT x ON baro_altitude, velocity_kmh, true_track, vertical_rate, altitude_log, velocity_log, heading_sin, heading_cos
      INTO NAME f VALUE v),
p AS (SELECT a.f AS x, b.f AS y, regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy,
             regr_count(b.v, a.v) AS n
      FROM l a JOIN l b ON a.rid = b.rid GROUP BY a.f, b.f)
SELECT x, y, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN CASE WHEN x = y THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS corr
FROM p
