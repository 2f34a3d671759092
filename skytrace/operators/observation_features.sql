-- Derived per-observation features.
SELECT id, velocity * 3.6 AS velocity_kmh_recalc,
  CASE WHEN baro_altitude IS NULL THEN NULL ELSE ln(1 + greatest(baro_altitude, 0)) END AS altitude_log,
  CASE WHEN velocity_kmh IS NULL THEN NULL ELSE ln(1 + greatest(velocity_kmh, 0)) END AS velocity_log,
  CASE WHEN velocity_kmh > 0 AND velocity_kmh <= 150 THEN 'slow' WHEN velocity_kmh > 150 AND velocity_kmh <= 350 THEN 'medium'
       WHEN velocity_kmh > 350 AND velocity_kmh <= 600 THEN 'fast' WHEN velocity_kmh > 600 AND velocity_kmh <= 900 THEN 'very_fast'
       WHEN velocity_kmh > 900 AND velocity_kmh <= 1500 THEN 'supersonic' END AS velocity_bin,
  abs(coalesce(geo_altitude, 0) - coalesce(baro_altitude, 0)) AS altitude_geo_diff,
  radians(coalesce(true_track, 0)) AS heading_rad, sin(radians(coalesce(true_track, 0))) AS heading_sin,
  cos(radians(coalesce(true_track, 0))) AS heading_cos,
  CASE WHEN on_ground IS NULL THEN 'Unknown' WHEN on_ground THEN 'Ground' ELSE 'Airborne' END AS ground_status
FROM staged_observations
