-- Ten username values with the most distinct events, ranked.
SELECT CAST(row_number() OVER (ORDER BY events DESC, username ASC) AS INTEGER) AS rank, username, events FROM (
  SELECT username, count(DISTINCT id) AS events FROM stored_events WHERE id IS NOT NULL AND username IS NOT NULL GROUP BY username
) ORDER BY events DESC, username ASC LIMIT 10
