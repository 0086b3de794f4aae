-- New stars (distinct watch events) per repository and UTC day.
SELECT repo, day, count(DISTINCT id) AS stars FROM (
  SELECT id, repo, type, CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS DATE) AS day FROM stored_events WHERE id IS NOT NULL
) WHERE day IS NOT NULL AND type = 'WatchEvent' AND repo IS NOT NULL
GROUP BY repo, day
