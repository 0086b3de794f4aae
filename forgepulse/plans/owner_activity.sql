-- Per owner (text before the first '/'): distinct events and repos.
SELECT split_part(repo, '/', 1) AS owner, count(DISTINCT id) AS events, count(DISTINCT repo) AS repos
FROM stored_events WHERE id IS NOT NULL AND repo IS NOT NULL GROUP BY owner
