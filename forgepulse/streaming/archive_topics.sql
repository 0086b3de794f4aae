-- Every message of the three topics, decoded, with its topic.
SELECT topic, value FROM (SELECT 'users' AS topic, msg_partition, msg_offset, decode(value) AS value FROM user_messages
  UNION ALL SELECT 'events', msg_partition, msg_offset, decode(value) FROM event_messages
  UNION ALL SELECT 'repos', msg_partition, msg_offset, decode(value) FROM repo_messages)
