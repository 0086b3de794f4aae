-- Repository messages as the six typed columns.
SELECT json_extract_string(j, '$.full_name') AS name,
       CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.size'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.size'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.size'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.size')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.size')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.size')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.size'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.size'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.size'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.size')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.size')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.size')
        END AS BIGINT) END AS size, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.stargazers_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.stargazers_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.stargazers_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.stargazers_count')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.stargazers_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.stargazers_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.stargazers_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.stargazers_count')
        END AS BIGINT) END AS stars,
       CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.watchers_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.watchers_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.watchers_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.watchers_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.watchers_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.watchers_count')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.watchers_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.watchers_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.watchers_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.watchers_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.watchers_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.watchers_count')
        END AS BIGINT) END AS watchers, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.forks_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.forks_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.forks_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.forks_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.forks_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.forks_count')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.forks_count'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.forks_count'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.forks_count'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.forks_count')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.forks_count')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.forks_count')
        END AS BIGINT) END AS forks,
       CASE WHEN json_type(j, '$.has_wiki') = 'BOOLEAN' THEN CAST(json_extract(j, '$.has_wiki') AS BOOLEAN) END AS has_wiki
FROM (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM repo_messages)
