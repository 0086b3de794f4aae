-- For every repository the ten whose stargazers overlap most with its own, of those with two common ones.
WITH fans AS (
  SELECT DISTINCT repo, username FROM stored_events WHERE type = 'WatchEvent' AND repo IS NOT NULL AND username IS NOT NULL
), sizes AS (
  SELECT repo, count(*) AS n FROM fans GROUP BY repo
), pairs AS (
  SELECT a.repo, b.repo AS similar_repo, count(*) AS shared
  FROM fans a JOIN fans b ON a.username = b.username AND a.repo <> b.repo GROUP BY a.repo, b.repo HAVING count(*) >= 2
), scored AS (
  SELECT p.*, shared / (a.n + b.n - shared) AS similarity
  FROM pairs p JOIN sizes a ON a.repo = p.repo JOIN sizes b ON b.repo = p.similar_repo
)
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY similarity DESC, shared DESC, similar_repo) AS rank, similar_repo, shared, similarity
FROM scored QUALIFY rank <= 10
