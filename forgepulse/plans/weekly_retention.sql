-- Users per first-activity UTC week and how many are active each later week.
WITH uw AS (
  SELECT DISTINCT username, CAST(date_trunc('week', day) AS DATE) AS week FROM (
    SELECT username, CAST(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS DATE) AS day FROM stored_events WHERE id IS NOT NULL
  ) WHERE day IS NOT NULL AND username IS NOT NULL
), c AS (SELECT username, min(week) AS cohort_week FROM uw GROUP BY username)
SELECT cohort_week, CAST(datediff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset, count(*) AS users
FROM uw JOIN c USING (username) GROUP BY cohort_week, week_offset
