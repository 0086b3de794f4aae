-- Types among the 100 latest distinct stored events.
WITH c AS (
  SELECT DISTINCT id, type, created_at, idn FROM (
    SELECT id, type, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at, CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN TRY_CAST(id AS DECIMAL(38,0)) END AS idn FROM stored_events WHERE id IS NOT NULL
  ) WHERE created_at IS NOT NULL
), top AS (
  SELECT * FROM c ORDER BY created_at DESC, (idn IS NULL) DESC, idn DESC, id DESC LIMIT 100
)
SELECT type, count(*) AS n FROM top GROUP BY type
