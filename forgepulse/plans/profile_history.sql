-- Runs of equal profile snapshots per login, in order of time.
WITH m AS (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
  FROM user_messages
), texts AS (
  SELECT msg_time, msg_partition, msg_offset, json_extract_string(j, '$.login') AS username,
         json_extract_string(j, '$.created_at') AS created,
         [CASE json_type(c) WHEN 'OBJECT' THEN coalesce(json_extract_string(c, '$."$numberInt"'), json_extract_string(c, '$."$numberLong"'))
               WHEN 'BIGINT' THEN json_extract_string(c, '$') WHEN 'UBIGINT' THEN json_extract_string(c, '$') WHEN 'VARCHAR' THEN json_extract_string(c, '$') END
          FOR c IN [json_extract(j, '$.public_repos'), json_extract(j, '$.followers'), json_extract(j, '$.following')]] AS counters
  FROM m WHERE json_type(j, '$.login') = 'VARCHAR'
), states AS (
  SELECT username, msg_time, [CASE WHEN regexp_full_match(c, '-?[0-9]+') THEN TRY_CAST(c AS BIGINT) END FOR c IN counters] AS n,
         CASE WHEN regexp_full_match(created, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created, '%Y-%m-%dT%H:%M:%SZ') END AS created_at
  FROM texts
  QUALIFY row_number() OVER (PARTITION BY username, msg_time ORDER BY msg_partition DESC, msg_offset DESC) = 1
), runs AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY username ORDER BY msg_time)
  QUALIFY row_number() OVER w = 1 OR (n[1], n[2], n[3], created_at) IS DISTINCT FROM lag((n[1], n[2], n[3], created_at)) OVER w
)
SELECT username, msg_time AT TIME ZONE 'UTC' AS valid_from,
       lead(msg_time) OVER (PARTITION BY username ORDER BY msg_time) AT TIME ZONE 'UTC' AS valid_to,
       n[1] AS repositories, n[2] AS followers, n[3] AS following, created_at
FROM runs
