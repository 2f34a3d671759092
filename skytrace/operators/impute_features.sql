-- Speed-model features with nulls replaced by the median over all rollup rows.
WITH f AS (SELECT id, baro_altitude, 0.0 AS true_track, avg_vertical_rate AS vertical_rate,
                  coalesce(CASE WHEN observation_count <> 0 THEN CAST(on_ground_count AS DOUBLE) / observation_count END, 0.0) AS on_ground_ratio
           FROM flight_rollup),
m AS (SELECT median(baro_altitude) AS b, median(true_track) AS t, median(vertical_rate) AS v, median(on_ground_ratio) AS g FROM f)
SELECT id, coalesce(baro_altitude, m.b, 0.0) AS baro_altitude, coalesce(true_track, m.t, 0.0) AS true_track,
       coalesce(vertical_rate, m.v, 0.0) AS vertical_rate, coalesce(on_ground_ratio, m.g, 0.0) AS on_ground_ratio
FROM f, m
