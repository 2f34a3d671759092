-- Model features per rollup row.
SELECT id, coalesce(CASE WHEN observation_count <> 0 THEN CAST(on_ground_count AS DOUBLE) / observation_count END, 0.0) AS on_ground_ratio,
  CASE WHEN avg_altitude IS NULL THEN NULL ELSE ln(1 + greatest(avg_altitude, 0)) END AS altitude_log,
  CASE WHEN avg_velocity_kmh IS NULL THEN NULL ELSE ln(1 + greatest(avg_velocity_kmh, 0)) END AS velocity_log,
  abs(coalesce(max_velocity_kmh, 0) - coalesce(avg_velocity_kmh, 0)) AS speed_delta,
  baro_altitude, avg_vertical_rate AS vertical_rate, 0.0 AS true_track
FROM flight_rollup
