-- Top twenty recent anomalies labelled by callsign, else address.
SELECT id, CASE WHEN callsign IS NOT NULL AND callsign <> '' THEN callsign ELSE icao24 END AS label, anomaly_score
FROM flight_rollup
WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
  AND anomaly_score >= 0.7
ORDER BY anomaly_score DESC, id ASC LIMIT 20
