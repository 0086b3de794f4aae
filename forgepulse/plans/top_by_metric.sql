-- Ten repositories with the most stars (largest per name), ranked.
SELECT CAST(row_number() OVER (ORDER BY stars DESC, name ASC) AS INTEGER) AS rank, name, stars FROM (
  SELECT name, max(stars) AS stars FROM (SELECT name, CASE WHEN regexp_full_match(stars, '-?[0-9]+') THEN TRY_CAST(stars AS BIGINT) END AS stars FROM stored_repos)
  WHERE name IS NOT NULL AND stars IS NOT NULL GROUP BY name
) ORDER BY stars DESC, name ASC LIMIT 10
