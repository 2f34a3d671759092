-- Distinct aircraft and unrounded mean speed over the last five minutes.
SELECT count(DISTINCT icao24) AS active_flights, avg(avg_velocity_kmh) AS avg_speed
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 5 MINUTE
