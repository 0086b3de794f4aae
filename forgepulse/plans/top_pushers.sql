-- Ten users with the most commits over distinct pushes, ranked.
WITH p AS (
  SELECT DISTINCT id, username, CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS size FROM stored_events
  WHERE id IS NOT NULL AND username IS NOT NULL AND type = 'PushEvent'
)
SELECT CAST(row_number() OVER (ORDER BY commits DESC, username ASC) AS INTEGER) AS rank, username, commits FROM (
  SELECT username, CAST(sum(size) AS BIGINT) AS commits FROM p WHERE size IS NOT NULL GROUP BY username
) ORDER BY commits DESC, username ASC LIMIT 10
