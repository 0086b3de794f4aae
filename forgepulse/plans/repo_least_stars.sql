-- Stored repository row with the smallest stars; ties to the smallest name.
SELECT name, stars
FROM (SELECT name, CASE WHEN regexp_full_match(stars, '-?[0-9]+') THEN TRY_CAST(stars AS BIGINT) END AS stars FROM stored_repos)
WHERE name IS NOT NULL AND stars IS NOT NULL
ORDER BY stars ASC, name ASC
LIMIT 1
