-- Latest profile and activity summary per username, whichever of them exists.
WITH profiles AS (
  WITH m AS (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM user_messages),
  u AS (SELECT * FROM m WHERE json_type(j, '$.login') = 'VARCHAR'),
  r AS (SELECT json_extract_string(j, '$.login') AS username, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.public_repos'))
              WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.public_repos'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.public_repos'), '$."$numberLong"'))
              WHEN 'BIGINT' THEN json_extract_string(j, '$.public_repos')
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.public_repos')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.public_repos')
          END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.public_repos'))
              WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.public_repos'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.public_repos'), '$."$numberLong"'))
              WHEN 'BIGINT' THEN json_extract_string(j, '$.public_repos')
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.public_repos')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.public_repos')
          END AS BIGINT) END AS repositories, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.followers'))
              WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.followers'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.followers'), '$."$numberLong"'))
              WHEN 'BIGINT' THEN json_extract_string(j, '$.followers')
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.followers')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.followers')
          END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.followers'))
              WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.followers'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.followers'), '$."$numberLong"'))
              WHEN 'BIGINT' THEN json_extract_string(j, '$.followers')
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.followers')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.followers')
          END AS BIGINT) END AS followers, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.following'))
              WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.following'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.following'), '$."$numberLong"'))
              WHEN 'BIGINT' THEN json_extract_string(j, '$.following')
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.following')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.following')
          END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.following'))
              WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.following'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.following'), '$."$numberLong"'))
              WHEN 'BIGINT' THEN json_extract_string(j, '$.following')
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.following')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.following')
          END AS BIGINT) END AS following, CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS created_at, msg_time, msg_partition, msg_offset FROM u),
  w AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) AS k FROM r)
  SELECT username, repositories, followers, following, created_at, CAST(msg_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen FROM w WHERE k = 1
), activity AS (
  SELECT username, count(*) AS events, count(DISTINCT repo) AS repos,
         count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
         CAST(coalesce(sum(size) FILTER (WHERE type = 'PushEvent'), 0) AS BIGINT) AS commits,
         min(created_at) AS first_at, max(created_at) AS last_at
  FROM (SELECT DISTINCT id, type, username, repo, CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS size, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at FROM stored_events WHERE id IS NOT NULL) WHERE username IS NOT NULL GROUP BY username
)
SELECT username, repositories, followers, following, created_at, last_seen,
       coalesce(events, 0) AS events, coalesce(repos, 0) AS repos_touched, coalesce(pushes, 0) AS pushes,
       coalesce(commits, 0) AS commits, first_at, last_at
FROM profiles FULL JOIN activity USING (username)
