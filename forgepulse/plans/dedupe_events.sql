-- One typed row per non-NULL event id.
SELECT DISTINCT id, type, username, repo, CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS size, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at
FROM stored_events WHERE id IS NOT NULL
