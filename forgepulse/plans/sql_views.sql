-- Stored rows per table.
SELECT 'users' AS name, count(*) AS n FROM stored_users
UNION ALL SELECT 'repos', count(*) FROM stored_repos
UNION ALL SELECT 'events', count(*) FROM stored_events
