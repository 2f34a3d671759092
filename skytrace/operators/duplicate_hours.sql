-- Hours held by more than one row of the hourly table.
SELECT bucket, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count
FROM hourly_partials GROUP BY bucket HAVING count(*) > 1
