-- Every events message unchanged.
SELECT 'events' AS topic, msg_partition, msg_offset, value FROM event_messages
