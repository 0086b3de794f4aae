-- Stored repository row with the smallest watchers; ties to the smallest name.
SELECT name, watchers
FROM (SELECT name, CASE WHEN regexp_full_match(watchers, '-?[0-9]+') THEN TRY_CAST(watchers AS BIGINT) END AS watchers FROM stored_repos)
WHERE name IS NOT NULL AND watchers IS NOT NULL
ORDER BY watchers ASC, name ASC
LIMIT 1
