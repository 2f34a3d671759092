-- One row per hour from the partials, keeping the newest row per (batch, hour).
WITH k AS (SELECT * FROM hourly_partials
           QUALIFY row_number() OVER (PARTITION BY batch_id, bucket ORDER BY id DESC) = 1)
SELECT bucket, CAST(sum(flight_count) AS BIGINT) AS flight_count, avg(avg_velocity) AS avg_velocity,
       avg(avg_altitude) AS avg_altitude, count(*) AS batches
FROM k GROUP BY bucket
