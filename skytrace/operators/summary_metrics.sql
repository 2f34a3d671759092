-- Headline figures over the last ten minutes of rollup rows.
SELECT count(DISTINCT icao24) AS active_flights,
       round(avg(avg_velocity_kmh), 1) AS avg_speed_kmh,
       round(avg(avg_altitude), 0) AS avg_altitude_m,
       count(DISTINCT origin_country) AS countries,
       CAST(sum(on_ground_count) AS BIGINT) AS on_ground
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 10 MINUTE
