-- Every events message with its payload decoded.
SELECT msg_partition, msg_offset, decode(value) AS value FROM event_messages
