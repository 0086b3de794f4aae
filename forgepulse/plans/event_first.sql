-- First event in the event order: time, integer id (non-integers after), id text.
SELECT id, type, created_at FROM (
  SELECT id, type, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at, CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS DECIMAL(38,0)) END AS idn FROM stored_events
) WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
ORDER BY created_at ASC, (idn IS NULL) ASC, idn ASC, id ASC LIMIT 1
