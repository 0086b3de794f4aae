-- COUNT(username) per username, NULL group included.
SELECT username, count(username) AS n FROM stored_events GROUP BY username
