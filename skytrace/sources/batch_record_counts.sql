-- Per replay batch: messages read, kept, broken and unkeyed.
WITH m AS (
  SELECT CAST(floor(epoch("timestamp") / 15) AS BIGINT) AS batch_id, decode(value) AS t FROM flight_messages),
c AS (
  SELECT batch_id,
    CASE WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'broken'
         WHEN json_extract_string(t, '$.icao24') IS NULL THEN 'unkeyed' ELSE 'kept' END AS outcome
  FROM m)
SELECT batch_id, count(*) AS read, count(*) FILTER (WHERE outcome = 'kept') AS kept,
       count(*) FILTER (WHERE outcome = 'broken') AS broken, count(*) FILTER (WHERE outcome = 'unkeyed') AS unkeyed
FROM c GROUP BY batch_id
