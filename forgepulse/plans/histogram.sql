-- Rows per type, NULL group included.
SELECT type, count(*) AS n FROM stored_events GROUP BY type
