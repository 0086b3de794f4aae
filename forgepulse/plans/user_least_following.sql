-- Stored user row with the smallest following; ties to the smallest username.
SELECT username, following
FROM (SELECT username, CASE WHEN regexp_full_match(following, '-?[0-9]+') THEN TRY_CAST(following AS BIGINT) END AS following FROM stored_users)
WHERE username IS NOT NULL AND following IS NOT NULL
ORDER BY following ASC, username ASC
LIMIT 1
