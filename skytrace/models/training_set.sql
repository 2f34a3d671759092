-- Rollup rows of the last seven days with mean speed and altitude, flagged per model.
SELECT id, icao24, origin_country, avg_velocity_kmh, max_velocity_kmh, avg_altitude, max_altitude, avg_vertical_rate,
       observation_count, on_ground_count, altitude_level, flight_region, baro_altitude, last_updated,
       baro_altitude IS NOT NULL AND avg_vertical_rate IS NOT NULL AND avg_velocity_kmh IS NOT NULL AS complete_velocity,
       avg_velocity_kmh IS NOT NULL AND avg_altitude IS NOT NULL AND avg_vertical_rate IS NOT NULL
         AND observation_count IS NOT NULL AS complete_cluster,
       avg_velocity_kmh IS NOT NULL AND avg_altitude IS NOT NULL AND avg_vertical_rate IS NOT NULL
         AND max_velocity_kmh IS NOT NULL AND max_altitude IS NOT NULL AS complete_anomaly
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 7 DAY
  AND avg_velocity_kmh IS NOT NULL AND avg_altitude IS NOT NULL
