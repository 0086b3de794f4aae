-- Event payloads decoded as UTF-8.
SELECT msg_partition, msg_offset, decode(value) AS text FROM event_messages
