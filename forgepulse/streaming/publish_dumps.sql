-- Lines per dump, published one message each.
SELECT 'users' AS topic, (SELECT count(*) FROM user_messages) AS n
UNION ALL SELECT 'events', (SELECT count(*) FROM event_messages)
UNION ALL SELECT 'repos', (SELECT count(*) FROM repo_messages)
