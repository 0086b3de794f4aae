-- Repository rows whose has_wiki is false.
SELECT * FROM stored_repos WHERE has_wiki = false
