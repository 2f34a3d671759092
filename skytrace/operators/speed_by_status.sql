-- Box statistics of speed per ground status.
WITH v AS (SELECT CASE WHEN on_ground IS NULL THEN 'Unknown' WHEN on_ground THEN 'Ground' ELSE 'Airborne' END AS status,
                  velocity_kmh AS v FROM staged_observations WHERE velocity_kmh BETWEEN 0 AND 1200),
q AS (SELECT status, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY status),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.status, f.n, f.q1, f.median, f.q3, min(v.v) FILTER (WHERE v.v >= f.lo) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS outliers
FROM f JOIN v ON v.status = f.status
GROUP BY f.status, f.n, f.q1, f.median, f.q3
