-- Nested event text fields lifted to columns.
SELECT CASE WHEN json_type(j, '$.actor.login') = 'VARCHAR' THEN json_extract_string(j, '$.actor.login') END AS username, CASE WHEN json_type(j, '$.actor.display_login') = 'VARCHAR' THEN json_extract_string(j, '$.actor.display_login') END AS display_login,
       CASE WHEN json_type(j, '$.repo.name') = 'VARCHAR' THEN json_extract_string(j, '$.repo.name') END AS repo, CASE WHEN json_type(j, '$.payload.ref') = 'VARCHAR' THEN json_extract_string(j, '$.payload.ref') END AS ref, CASE WHEN json_type(j, '$.payload.action') = 'VARCHAR' THEN json_extract_string(j, '$.payload.action') END AS action
FROM (SELECT msg_partition, msg_offset, msg_time, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j FROM event_messages)
