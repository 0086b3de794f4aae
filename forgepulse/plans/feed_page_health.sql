-- Per saved feed page: valid JSON array or not, events held, events no earlier page showed.
WITH p AS (
  SELECT page_id, fetched_at, http_status, coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false) AS valid, body
  FROM feed_pages
), el AS (
  SELECT page_id, fetched_at, unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS e FROM p WHERE valid
), seen AS (
  SELECT page_id, fetched_at, json_extract_string(e, '$.id') AS id FROM el
  WHERE json_type(e) = 'OBJECT' AND json_extract_string(e, '$.id') IS NOT NULL
), first AS (
  SELECT id, arg_min(page_id, (fetched_at, page_id)) AS page_id FROM seen GROUP BY id
)
SELECT p.page_id, CAST(p.fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at, p.http_status, p.valid,
       coalesce((SELECT count(*) FROM seen s WHERE s.page_id = p.page_id), 0) AS events,
       coalesce((SELECT count(*) FROM first f WHERE f.page_id = p.page_id), 0) AS new_events
FROM p
