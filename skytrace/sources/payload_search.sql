-- Messages whose payload text contains an emergency squawk code.
SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
       decode(key) AS key, decode(value) AS value
FROM flight_messages
WHERE value IS NOT NULL AND regexp_matches(decode(value), '"squawk": "7[567]00"')
