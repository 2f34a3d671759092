-- Speeds in 30 km/h bins over [0, 1200], empty bins included.
WITH b AS (SELECT CAST(least(floor(velocity_kmh / 30), 39) AS INTEGER) AS bin, count(*) AS n
           FROM staged_observations WHERE velocity_kmh >= 0 AND velocity_kmh <= 1200 GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, CAST(r.bin * 30 AS DOUBLE) AS bin_start, coalesce(b.n, 0) AS count
FROM (SELECT range AS bin FROM range(40)) r LEFT JOIN b ON r.bin = b.bin ORDER BY 1
