-- Follower text and its 64-bit integer value.
SELECT followers AS followers_text, CASE WHEN regexp_full_match(followers, '-?[0-9]+') THEN TRY_CAST(followers AS BIGINT) END AS followers FROM stored_users
