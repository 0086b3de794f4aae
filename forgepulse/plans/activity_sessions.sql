-- Events of a user at most 30 minutes apart form a session.
WITH e AS (
  SELECT DISTINCT id, username, repo, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS moment FROM stored_events
  WHERE id IS NOT NULL AND username IS NOT NULL AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
    AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
), marked AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY username ORDER BY moment) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM e
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY username ORDER BY moment RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT username, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS events, count(DISTINCT repo) AS repos
FROM numbered GROUP BY username, session
