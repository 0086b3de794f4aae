-- The least common non-NULL event type over stored rows.
SELECT type, count(*) AS n FROM stored_events WHERE type IS NOT NULL
GROUP BY type ORDER BY n ASC, type ASC LIMIT 1
