-- Headings in 10-degree bins over [0, 360], empty bins included.
WITH b AS (SELECT CAST(least(floor(true_track / 10), 35) AS INTEGER) AS bin, count(*) AS n
           FROM staged_observations WHERE true_track >= 0 AND true_track <= 360 GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, CAST(r.bin * 10 AS DOUBLE) AS bin_start, coalesce(b.n, 0) AS count
FROM (SELECT range AS bin FROM range(36)) r LEFT JOIN b ON r.bin = b.bin ORDER BY 1
