-- Malformed or keyless messages with their reason.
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
SELECT topic, msg_partition, msg_offset,
       CASE WHEN NOT coalesce(ok, false) THEN 'malformed' ELSE 'missing_key' END AS reason, value
FROM c WHERE NOT coalesce(ok, false) OR coalesce(key_type, '') <> 'VARCHAR'
