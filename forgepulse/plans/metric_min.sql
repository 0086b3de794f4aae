-- Smallest value of each repository counter.
SELECT min(CASE WHEN regexp_full_match(size, '-?[0-9]+') THEN TRY_CAST(size AS BIGINT) END) AS min_size, min(CASE WHEN regexp_full_match(stars, '-?[0-9]+') THEN TRY_CAST(stars AS BIGINT) END) AS min_stars,
       min(CASE WHEN regexp_full_match(watchers, '-?[0-9]+') THEN TRY_CAST(watchers AS BIGINT) END) AS min_watchers, min(CASE WHEN regexp_full_match(forks, '-?[0-9]+') THEN TRY_CAST(forks AS BIGINT) END) AS min_forks FROM stored_repos
