-- Repositories ranked for three phrases by the words of their latest descriptions.
WITH m AS (
  SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j
  FROM repo_messages
), latest AS (
  SELECT json_extract_string(j, '$.full_name') AS name,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description
  FROM m WHERE json_type(j, '$.full_name') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.full_name') ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
), texts AS (
  SELECT name, regexp_extract_all(lower(description), '[\p{L}\p{M}\p{N}]+') AS words FROM latest WHERE description IS NOT NULL
), docs AS (
  SELECT name, words, len(words) AS length FROM texts WHERE len(words) > 0
), totals AS (
  SELECT count(*) AS texts, avg(length) AS mean FROM docs
), asked AS (
  SELECT phrase, unnest(list_distinct(regexp_extract_all(lower(phrase), '[\p{L}\p{M}\p{N}]+'))) AS word
  FROM (VALUES ('Memory leak'), ('flaky tests'), ('smörgåsbord 漢字')) AS t(phrase)
), found AS (
  SELECT name, length, word, count(*) AS f FROM (SELECT name, length, unnest(words) AS word FROM docs) GROUP BY ALL
), hits AS (
  SELECT phrase, name, length, f, count(*) OVER (PARTITION BY phrase, word) AS n FROM found JOIN asked USING (word)
), scored AS (
  SELECT phrase, name, round(sum(ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM hits, totals GROUP BY phrase, name
)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, name) AS rank, name, score FROM scored
QUALIFY rank <= 20
