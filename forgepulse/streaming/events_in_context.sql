-- Events with the latest snapshot of their actor and repository that is no newer than they are.
WITH events AS (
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
), users AS (
  SELECT * FROM (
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
        END AS BIGINT) END AS following, CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS created_at, msg_time, msg_partition, msg_offset FROM u)
SELECT username, repositories, followers, following, msg_time AT TIME ZONE 'UTC' AS seen FROM r
QUALIFY row_number() OVER (PARTITION BY username, msg_time ORDER BY msg_partition DESC, msg_offset DESC) = 1
  )
), repos AS (
  SELECT * FROM (
WITH m AS (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM repo_messages),
u AS (SELECT * FROM m WHERE json_type(j, '$.full_name') = 'VARCHAR'),
r AS (SELECT json_extract_string(j, '$.full_name') AS name, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.size'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.size'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.size'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.size')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.size')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.size')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.size'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.size'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.size'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.size')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.size')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.size')
        END AS BIGINT) END AS size, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.stargazers_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.stargazers_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.stargazers_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.stargazers_count')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.stargazers_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.stargazers_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.stargazers_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.stargazers_count')
        END AS BIGINT) END AS stars, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.watchers_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.watchers_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.watchers_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.watchers_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.watchers_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.watchers_count')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.watchers_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.watchers_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.watchers_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.watchers_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.watchers_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.watchers_count')
        END AS BIGINT) END AS watchers, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.forks_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.forks_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.forks_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.forks_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.forks_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.forks_count')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.forks_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.forks_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.forks_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.forks_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.forks_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.forks_count')
        END AS BIGINT) END AS forks, CASE WHEN json_type(j, '$.has_wiki') = 'BOOLEAN' THEN CAST(json_extract(j, '$.has_wiki') AS BOOLEAN) END AS has_wiki, msg_time, msg_partition, msg_offset FROM u)
SELECT name, stars, watchers, forks, msg_time AT TIME ZONE 'UTC' AS seen FROM r
QUALIFY row_number() OVER (PARTITION BY name, msg_time ORDER BY msg_partition DESC, msg_offset DESC) = 1
  )
)
SELECT e.id, e.type, e.username, e.repo, e.created_at, u.repositories, u.followers, u.following, u.seen AS user_seen,
       r.stars, r.watchers, r.forks, r.seen AS repo_seen
FROM events e
ASOF LEFT JOIN users u ON e.username = u.username AND e.created_at >= u.seen
ASOF LEFT JOIN repos r ON e.repo = r.name AND e.created_at >= r.seen
