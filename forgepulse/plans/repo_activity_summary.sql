-- Per repository: events, actors, pushes, commits, stars, forks, period.
SELECT repo, count(*) AS events, count(DISTINCT username) AS actors,
       count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
       CAST(coalesce(sum(size) FILTER (WHERE type = 'PushEvent'), 0) AS BIGINT) AS commits,
       count(*) FILTER (WHERE type = 'WatchEvent') AS stars_gained,
       count(*) FILTER (WHERE type = 'ForkEvent') AS forks_made,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT DISTINCT id, type, username, repo, CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS size, CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS created_at FROM stored_events WHERE id IS NOT NULL) WHERE repo IS NOT NULL GROUP BY repo
