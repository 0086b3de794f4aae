-- Commits of push events: the first copy of each event, the first place of each sha.
WITH m AS (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
  FROM event_messages
), events AS (
  SELECT j, json_extract_string(j, '$.id') AS event_id FROM m WHERE json_extract_string(j, '$.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time, msg_partition, msg_offset) = 1
), listed AS (
  SELECT event_id, j, CAST(json_extract(j, '$.payload.commits[*]') AS JSON[]) AS commits,
         unnest(range(len(CAST(json_extract(j, '$.payload.commits[*]') AS JSON[])))) + 1 AS place
  FROM events WHERE json_extract_string(j, '$.type') = 'PushEvent' AND json_type(j, '$.payload.commits') = 'ARRAY'
), rows AS (
  SELECT event_id, j, commits[place] AS c, place FROM listed
)
SELECT event_id, json_extract_string(c, '$.sha') AS sha, json_extract_string(j, '$.repo.name') AS repo,
       json_extract_string(j, '$.actor.login') AS pusher,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(json_extract_string(j, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') END AS pushed_at,
       json_extract_string(c, '$.author.name') AS author_name, json_extract_string(c, '$.author.email') AS author_email,
       json_extract_string(c, '$.message') AS message
FROM rows WHERE json_type(c) = 'OBJECT' AND json_extract_string(c, '$.sha') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, json_extract_string(c, '$.sha') ORDER BY place) = 1
