-- Stored event rows of type PushEvent.
SELECT count(*) AS n FROM stored_events WHERE type = 'PushEvent'
