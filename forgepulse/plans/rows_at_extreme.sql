-- Every user row at the largest follower count.
WITH u AS (SELECT username, CASE WHEN regexp_full_match(followers, '-?[0-9]+') THEN TRY_CAST(followers AS BIGINT) END AS followers FROM stored_users)
SELECT username, followers FROM u WHERE followers = (SELECT max(followers) FROM u)
