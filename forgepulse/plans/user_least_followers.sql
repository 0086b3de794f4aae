-- Stored user row with the smallest followers; ties to the smallest username.
SELECT username, followers
FROM (SELECT username, CASE WHEN regexp_full_match(followers, '-?[0-9]+') THEN TRY_CAST(followers AS BIGINT) END AS followers FROM stored_users)
WHERE username IS NOT NULL AND followers IS NOT NULL
ORDER BY followers ASC, username ASC
LIMIT 1
