-- Stored event row last in the event order, any type, as text.
SELECT id, type, username, repo, size, created_at FROM (
  SELECT *, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS t, CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS DECIMAL(38,0)) END AS idn FROM stored_events
) WHERE id IS NOT NULL AND t IS NOT NULL
ORDER BY t DESC, (idn IS NULL) DESC, idn DESC, id DESC LIMIT 1
