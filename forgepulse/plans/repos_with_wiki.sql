-- Repository rows whose has_wiki is true.
SELECT count(*) AS n FROM stored_repos WHERE has_wiki = true
