-- Speed, band and both region variants recomputed per staged observation.
SELECT id, round(velocity * 3.6, 2) AS velocity_kmh,
  CASE WHEN baro_altitude IS NULL THEN 'unknown' WHEN baro_altitude <= 0 THEN 'ground' WHEN baro_altitude < 1000 THEN 'low'
       WHEN baro_altitude < 6000 THEN 'medium' WHEN baro_altitude < 12000 THEN 'high' ELSE 'very_high' END AS altitude_level,
  CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'unknown' WHEN latitude > 60 THEN 'arctic' WHEN latitude < -60 THEN 'antarctic'
       WHEN latitude BETWEEN 0 AND 60 AND longitude BETWEEN -30 AND 60 THEN 'europe_africa'
       WHEN latitude BETWEEN 0 AND 60 AND longitude BETWEEN 60 AND 150 THEN 'asia_pacific'
       WHEN latitude BETWEEN 0 AND 60 AND longitude BETWEEN -180 AND -30 THEN 'north_america'
       WHEN latitude BETWEEN -60 AND 0 AND longitude BETWEEN -90 AND -30 THEN 'south_america' ELSE 'other' END AS flight_region,
  CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'unknown' WHEN latitude > 60 THEN 'arctic' WHEN latitude < -60 THEN 'antarctic'
       WHEN latitude > 0 AND latitude < 60 AND longitude > -30 AND longitude < 60 THEN 'europe_africa'
       WHEN latitude > 0 AND latitude < 60 AND longitude > 60 AND longitude < 150 THEN 'asia_pacific'
       WHEN latitude > 0 AND latitude < 60 AND longitude > -180 AND longitude < -30 THEN 'north_america'
       WHEN latitude > -60 AND latitude < 0 AND longitude > -90 AND longitude < -30 THEN 'south_america' ELSE 'other' END AS region_strict
FROM staged_observations
