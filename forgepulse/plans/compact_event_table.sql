-- The stored events, rows unchanged.
SELECT id, type, username, repo, size, created_at FROM stored_events
