-- Largest value of each user counter.
SELECT max(CASE WHEN regexp_full_match(repositories, '-?[0-9]+') THEN TRY_CAST(repositories AS BIGINT) END) AS max_repositories, max(CASE WHEN regexp_full_match(followers, '-?[0-9]+') THEN TRY_CAST(followers AS BIGINT) END) AS max_followers,
       max(CASE WHEN regexp_full_match(following, '-?[0-9]+') THEN TRY_CAST(following AS BIGINT) END) AS max_following FROM stored_users
