-- Newest staged observations of the last hour, capped.
SELECT id, icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity_kmh, true_track,
       vertical_rate, on_ground, altitude_level, flight_region, ingested_at
FROM staged_observations
WHERE ingested_at >= (SELECT max(ingested_at) FROM staged_observations) - INTERVAL 1 HOUR
ORDER BY ingested_at DESC, id ASC LIMIT 5000
