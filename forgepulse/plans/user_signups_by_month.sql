-- Users per UTC month of their earliest valid created_at.
SELECT CAST(date_trunc('month', first_at) AS DATE) AS month, count(*) AS users FROM (
  SELECT username, min(CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END) AS first_at FROM stored_users WHERE username IS NOT NULL GROUP BY username
) WHERE first_at IS NOT NULL GROUP BY month
