-- Text carried by each repository star counter.
SELECT msg_partition, msg_offset,
       CASE json_type(json_extract(j, '$.stargazers_count'))
         WHEN 'OBJECT' THEN coalesce(json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberInt"'),
                                     json_extract_string(json_extract(j, '$.stargazers_count'), '$."$numberLong"'))
         WHEN 'NULL' THEN NULL
         ELSE json_extract_string(j, '$.stargazers_count')
       END AS stars_text
FROM (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM repo_messages)
