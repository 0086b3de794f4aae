-- New stars per repository in the last seven days and in the seven before, ranked by the difference.
WITH e AS (
  SELECT DISTINCT id, type, repo, CAST(try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS day FROM stored_events
  WHERE id IS NOT NULL AND regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
), aged AS (
  SELECT *, (SELECT max(day) FROM e) - day AS age FROM e
), stars AS (
  SELECT repo, count(*) FILTER (WHERE age < 7) AS stars, count(*) FILTER (WHERE age >= 7) AS stars_before
  FROM aged WHERE type = 'WatchEvent' AND repo IS NOT NULL AND age < 14 GROUP BY repo
)
SELECT rank() OVER (ORDER BY stars - stars_before DESC, stars DESC) AS rank, repo, stars, stars_before, stars - stars_before AS gain FROM stars
