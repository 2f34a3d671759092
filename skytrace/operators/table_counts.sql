-- Row counts of the five data layers.
SELECT 'flight_messages' AS tbl, count(*) AS rows FROM flight_messages
UNION ALL SELECT 'staged_observations', count(*) FROM staged_observations
UNION ALL SELECT 'flight_rollup', count(*) FROM flight_rollup
UNION ALL SELECT 'country_summary', count(*) FROM country_summary
UNION ALL SELECT 'hourly_partials', count(*) FROM hourly_partials
