-- User row created earliest; ties to the smallest username.
SELECT username, created_at FROM (SELECT username, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at FROM stored_users)
WHERE username IS NOT NULL AND created_at IS NOT NULL
ORDER BY created_at ASC, username ASC LIMIT 1
