-- Stored user row with the smallest repositories; ties to the smallest username.
SELECT username, repositories
FROM (SELECT username, CASE WHEN regexp_full_match(repositories, '-?[0-9]+') THEN TRY_CAST(repositories AS BIGINT) END AS repositories FROM stored_users)
WHERE username IS NOT NULL AND repositories IS NOT NULL
ORDER BY repositories ASC, username ASC
LIMIT 1
