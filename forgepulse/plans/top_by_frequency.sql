-- Five repositories in the most stored event rows, ranked.
SELECT CAST(row_number() OVER (ORDER BY n DESC, repo ASC) AS INTEGER) AS rank, repo, n FROM (
  SELECT repo, count(*) AS n FROM stored_events WHERE repo IS NOT NULL GROUP BY repo
) ORDER BY n DESC, repo ASC LIMIT 5
