-- Repository rows whose has_wiki is false.
SELECT count(*) AS n FROM stored_repos WHERE has_wiki = false
