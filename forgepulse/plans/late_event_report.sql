-- Per UTC event day: messages, late ones and the worst lateness.
WITH p AS (
  SELECT msg_time, CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS created_at FROM (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM event_messages)
), l AS (
  SELECT CAST(created_at AS DATE) AS day,
         CAST(floor((epoch_us(msg_time) - epoch_us(created_at)) / 1000000.0) AS BIGINT) AS lateness
  FROM p WHERE created_at IS NOT NULL
)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE lateness > 3600) AS late, max(lateness) AS max_lateness_seconds
FROM l GROUP BY day
