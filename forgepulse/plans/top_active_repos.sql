-- Ten repo values with the most distinct events, ranked.
SELECT CAST(row_number() OVER (ORDER BY events DESC, repo ASC) AS INTEGER) AS rank, repo, events FROM (
  SELECT repo, count(DISTINCT id) AS events FROM stored_events WHERE id IS NOT NULL AND repo IS NOT NULL GROUP BY repo
) ORDER BY events DESC, repo ASC LIMIT 10
