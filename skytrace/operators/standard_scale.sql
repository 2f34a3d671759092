-- Clustering features of complete rollup rows standardised with population std.
WITH r AS (SELECT id, avg_velocity_kmh AS a, avg_altitude AS b, avg_vertical_rate AS c, CAST(observation_count AS DOUBLE) AS d
           FROM flight_rollup WHERE avg_velocity_kmh IS NOT NULL AND avg_altitude IS NOT NULL
             AND avg_vertical_rate IS NOT NULL AND observation_count IS NOT NULL),
s AS (SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(b) AS mb, stddev_pop(b) AS sb, avg(c) AS mc, stddev_pop(c) AS sc,
             avg(d) AS md, stddev_pop(d) AS sd FROM r)
SELECT id, CASE WHEN sa > 0 THEN (a - ma) / sa ELSE a - ma END AS avg_velocity_kmh,
       CASE WHEN sb > 0 THEN (b - mb) / sb ELSE b - mb END AS avg_altitude,
       CASE WHEN sc > 0 THEN (c - mc) / sc ELSE c - mc END AS avg_vertical_rate,
       CASE WHEN sd > 0 THEN (d - md) / sd ELSE d - md END AS observation_count
FROM r, s
