-- Each event once, from the first of the stored table, the topic and the feed that has it.
WITH stored AS (
  SELECT DISTINCT id, type, username, repo, CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS size, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at
  FROM stored_events WHERE id IS NOT NULL
), topic AS (
  SELECT id, type, username, repo, size, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_time, msg_partition, msg_offset) AS k FROM (SELECT msg_partition, msg_offset, msg_time,
           json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.type') AS type,
           json_extract_string(j, '$.actor.login') AS username, json_extract_string(j, '$.repo.name') AS repo,
           CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.payload.size'))
              WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.payload.size'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.payload.size'), '$."$numberLong"'))
              WHEN 'BIGINT' THEN json_extract_string(j, '$.payload.size')
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.payload.size')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.payload.size')
          END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.payload.size'))
              WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.payload.size'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.payload.size'), '$."$numberLong"'))
              WHEN 'BIGINT' THEN json_extract_string(j, '$.payload.size')
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.payload.size')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.payload.size')
          END AS BIGINT) END AS size,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS created_at
    FROM (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM event_messages))
    WHERE id IS NOT NULL
  ) WHERE k = 1
), feed AS (
  WITH el AS (
    SELECT unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM feed_pages
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
  ), ev AS (
    SELECT json_extract_string(e, '$.id') AS id,
           json_extract_string(e, '$.type') AS type,
           json_extract_string(e, '$.actor.login') AS username,
           json_extract_string(e, '$.repo.name') AS repo,
           CASE WHEN json_type(e, '$.payload.size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.payload.size') AS BIGINT) END AS size,
           CASE WHEN regexp_full_match(json_extract_string(e, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(json_extract_string(e, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS created_at
    FROM el WHERE json_type(e) = 'OBJECT' AND json_extract_string(e, '$.id') IS NOT NULL
  )
  SELECT DISTINCT id, type, username, repo, size, created_at FROM ev
), united AS (
  SELECT *, 'stored' AS source, 1 AS k FROM stored UNION ALL
  SELECT *, 'topic', 2 FROM topic UNION ALL
  SELECT *, 'feed', 3 FROM feed
)
SELECT id, type, username, repo, size, created_at, source FROM united
QUALIFY row_number() OVER (PARTITION BY id ORDER BY k) = 1
