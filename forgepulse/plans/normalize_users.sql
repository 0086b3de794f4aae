-- User messages as the five typed columns.
SELECT json_extract_string(j, '$.login') AS username,
       CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.public_repos'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.public_repos'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.public_repos'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.public_repos')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.public_repos')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.public_repos')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.public_repos'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.public_repos'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.public_repos'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.public_repos')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.public_repos')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.public_repos')
        END AS BIGINT) END AS repositories, CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.followers'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.followers'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.followers'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.followers')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.followers')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.followers')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.followers'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.followers'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.followers'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.followers')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.followers')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.followers')
        END AS BIGINT) END AS followers,
       CASE WHEN regexp_full_match(CASE json_type(json_extract(j, '$.following'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.following'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.following'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.following')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.following')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.following')
        END, '-?[0-9]+') THEN TRY_CAST(CASE json_type(json_extract(j, '$.following'))
            WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.following'), '$."$numberInt"'), json_extract_string(json_extract(j, '$.following'), '$."$numberLong"'))
            WHEN 'BIGINT' THEN json_extract_string(j, '$.following')
            WHEN 'UBIGINT' THEN json_extract_string(j, '$.following')
            WHEN 'VARCHAR' THEN json_extract_string(j, '$.following')
        END AS BIGINT) END AS following,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS created_at
FROM (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM user_messages)
