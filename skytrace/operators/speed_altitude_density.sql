-- 40 x 40 count grid of mean speed against mean altitude over airborne rollup rows.
WITH r AS (SELECT avg_velocity_kmh AS x, avg_altitude AS y FROM flight_rollup WHERE avg_velocity_kmh > 50 AND avg_altitude > 100),
b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM r),
t AS (SELECT CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor((x - x0) / (x1 - x0) * 40), 39) END AS INTEGER) AS x_bin,
             CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor((y - y0) / (y1 - y0) * 40), 39) END AS INTEGER) AS y_bin,
             x0, x1, y0, y1 FROM r, b)
SELECT x_bin, y_bin, any_value(x0) + x_bin * (any_value(x1) - any_value(x0)) / 40 AS x_low,
       any_value(y0) + y_bin * (any_value(y1) - any_value(y0)) / 40 AS y_low, count(*) AS count
FROM t GROUP BY x_bin, y_bin
