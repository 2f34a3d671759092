-- MAE, RMSE and R squared of stored speed predictions.
WITH p AS (SELECT avg_velocity_kmh AS y, predicted_velocity AS p FROM flight_rollup
           WHERE avg_velocity_kmh IS NOT NULL AND predicted_velocity IS NOT NULL)
SELECT count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM p
