-- Per topic: messages, malformed, missing key, repeated bodies.
WITH m AS (
  SELECT 'users' AS topic, msg_partition, msg_offset, decode(value) AS value FROM user_messages
  UNION ALL SELECT 'events', msg_partition, msg_offset, decode(value) FROM event_messages
  UNION ALL SELECT 'repos', msg_partition, msg_offset, decode(value) FROM repo_messages
), b AS (
  SELECT *, regexp_replace(value, '\n$', '') AS body FROM m
), c AS (
  SELECT *, json_type(obj, CASE topic WHEN 'users' THEN '$.login' WHEN 'events' THEN '$.id' ELSE '$.full_name' END) AS key_type
  FROM (SELECT *, obj IS NOT NULL AS ok
        FROM (SELECT *, CASE WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS obj FROM b))
)
SELECT t.topic, coalesce(messages, 0) AS messages, coalesce(malformed, 0) AS malformed,
       coalesce(missing_key, 0) AS missing_key, coalesce(repeated, 0) AS repeated
FROM (VALUES ('users'), ('events'), ('repos')) t(topic) LEFT JOIN (
  SELECT topic, count(*) AS messages, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS malformed,
         count(*) FILTER (WHERE coalesce(ok, false) AND coalesce(key_type, '') <> 'VARCHAR') AS missing_key,
         count(*) FILTER (WHERE coalesce(ok, false)) - count(DISTINCT body) FILTER (WHERE coalesce(ok, false)) AS repeated
  FROM c GROUP BY topic
) s USING (topic)
