-- User messages against the declared profile fields.
SELECT CASE WHEN json_type(j, '$.login') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.login') END AS login, CASE WHEN json_type(j, '$.type') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.type') END AS type,
       CASE WHEN json_type(j, '$.site_admin') = 'BOOLEAN' THEN CAST(json_extract(j, '$.site_admin') AS BOOLEAN) END AS site_admin,
       CASE WHEN json_type(j, '$.created_at') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.created_at') END AS created_at, CASE WHEN json_type(j, '$.updated_at') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.updated_at') END AS updated_at
FROM (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM user_messages)
