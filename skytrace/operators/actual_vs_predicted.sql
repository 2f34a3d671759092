-- First 500 observed/predicted pairs by id with one axis range over all pairs.
WITH p AS (SELECT id, avg_velocity_kmh AS actual, predicted_velocity AS predicted FROM flight_rollup
           WHERE avg_velocity_kmh IS NOT NULL AND predicted_velocity IS NOT NULL),
b AS (SELECT least(min(actual), min(predicted)) AS axis_min, greatest(max(actual), max(predicted)) AS axis_max FROM p)
SELECT id, actual, predicted, axis_min, axis_max FROM (SELECT * FROM p ORDER BY id LIMIT 500) x, b
