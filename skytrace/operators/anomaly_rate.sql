-- Scored rows and the share flagged at 0.7.
SELECT count(*) AS scored, count(*) FILTER (WHERE anomaly_score >= 0.7) AS flagged,
       CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE anomaly_score >= 0.7) * 100.0 / count(*), 2) END AS pct
FROM flight_rollup WHERE anomaly_score IS NOT NULL
