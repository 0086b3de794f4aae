-- Distinct usernames per UTC day.
SELECT day, count(DISTINCT username) AS users FROM (SELECT *, CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS DATE) AS day FROM stored_events WHERE id IS NOT NULL) WHERE day IS NOT NULL GROUP BY day
