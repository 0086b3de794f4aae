-- Types among the 100 latest distinct events of valid feed pages.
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
),
c AS (SELECT DISTINCT id, type, created_at, CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS DECIMAL(38,0)) END AS idn FROM ev WHERE created_at IS NOT NULL),
top AS (SELECT * FROM c ORDER BY created_at DESC, (idn IS NULL) DESC, idn DESC, id DESC LIMIT 100)
SELECT type, count(*) AS n FROM top GROUP BY type
