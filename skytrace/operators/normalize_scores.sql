-- Min-max rescaled anomaly scores over the last thirty minutes.
WITH r AS (
  SELECT id, anomaly_score FROM flight_rollup
  WHERE last_updated >= (SELECT max(last_updated) FROM flight_rollup) - INTERVAL 30 MINUTE
    AND anomaly_score IS NOT NULL),
b AS (SELECT min(anomaly_score) AS lo, max(anomaly_score) AS hi FROM r)
SELECT id, anomaly_score,
       CASE WHEN hi = lo THEN 0.0 ELSE (anomaly_score - lo) / (hi - lo) END AS normalized
FROM r, b
