-- Every rollup row ever scored at or above 0.7.
SELECT id, icao24, callsign, anomaly_score, last_updated FROM flight_rollup
WHERE anomaly_score >= 0.7 ORDER BY anomaly_score DESC, id ASC
