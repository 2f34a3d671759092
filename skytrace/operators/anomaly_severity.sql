-- Severity tier and percent figure for every rollup row.
SELECT id, anomaly_score,
       CASE WHEN anomaly_score IS NULL THEN NULL WHEN anomaly_score >= 0.8 THEN 'red'
            WHEN anomaly_score >= 0.65 THEN 'orange' ELSE 'green' END AS severity,
       round(anomaly_score * 100, 1) AS score_pct
FROM flight_rollup
