-- Registry rows with the active flag derived from history.
SELECT id, model_name, version, trained_at, is_active AS stored_active,
       row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, id DESC) = 1 AS active
FROM model_runs
