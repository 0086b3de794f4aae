-- Stored repository row with the smallest forks; ties to the smallest name.
SELECT name, forks
FROM (SELECT name, CASE WHEN regexp_full_match(forks, '-?[0-9]+') THEN TRY_CAST(forks AS BIGINT) END AS forks FROM stored_repos)
WHERE name IS NOT NULL AND forks IS NOT NULL
ORDER BY forks ASC, name ASC
LIMIT 1
