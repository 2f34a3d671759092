-- Twenty countries with the most distinct aircraft among staged observations.
SELECT origin_country, count(DISTINCT icao24) AS unique_aircraft FROM staged_observations
WHERE origin_country IS NOT NULL GROUP BY origin_country
ORDER BY unique_aircraft DESC, origin_country ASC LIMIT 20
