-- Fifty equal-width score bins split by the 0.7 flag.
WITH s AS (SELECT anomaly_score AS v FROM flight_rollup WHERE anomaly_score IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM s),
t AS (SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((v - lo) / w), 49) END AS INTEGER) AS bin,
             v >= 0.7 AS flagged, lo, w FROM s, b)
SELECT bin, flagged, any_value(lo) + bin * any_value(w) AS bin_low, count(*) AS count
FROM t GROUP BY bin, flagged
