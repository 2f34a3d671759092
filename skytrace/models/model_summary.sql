-- One line per model from its active run.
SELECT model_name, model_type AS algorithm,
       CASE model_name WHEN 'velocity_predictor' THEN 'regression' WHEN 'flight_clusterer' THEN 'clustering'
                       WHEN 'anomaly_detector' THEN 'anomaly detection' END AS task,
       metric_name, metric_value, artifact_path, version, training_rows, trained_at
FROM model_runs
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, id DESC) = 1
