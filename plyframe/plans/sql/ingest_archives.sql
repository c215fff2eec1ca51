-- Store rows from each player's last three listed archives.
WITH li AS (
  SELECT player, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM archive_index) WHERE rn = 1),
lp AS (
  SELECT player, CAST(json_extract_string(body, '$.archives[*]') AS VARCHAR[]) AS archives FROM li
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.archives') = 'ARRAY'),
urls AS (SELECT DISTINCT player, unnest(archives) AS url FROM lp),
au AS (SELECT player, url, (list_extract(string_split(url, '/'), -2) || '_' || list_extract(string_split(url, '/'), -1)) AS month FROM urls),
top AS (SELECT player, url, month FROM (SELECT *, row_number() OVER (PARTITION BY player ORDER BY url DESC) AS r FROM au) WHERE r <= 3),
lpay AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url
      ORDER BY fetched_at DESC, (status = 200) DESC NULLS LAST, body IS NOT NULL DESC, body DESC) AS rn
    FROM archive_payloads) WHERE rn = 1),
sel AS (SELECT t.player, t.month, p.url, p.fetched_at, p.status, p.body FROM top t JOIN lpay p ON p.url = t.url),
k AS (SELECT DISTINCT url, fetched_at, status, body FROM sel),
kg AS (SELECT url, fetched_at, status, body, unnest(json_extract(body, '$.games[*]')) AS g FROM k
       WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.games') = 'ARRAY'),
kbad AS (SELECT DISTINCT url, fetched_at, status, body FROM kg WHERE NOT (
        json_type(g) = 'OBJECT' AND
        coalesce(json_type(g, '$.uuid') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.url') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.time_class') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.time_control') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.rules') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.eco') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.tcn') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.pgn') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.fen') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.initial_setup') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.end_time') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND
        coalesce(json_type(g, '$.rated') IN ('BOOLEAN', 'NULL'), true) AND
        coalesce(json_type(g, '$.white') IN ('OBJECT', 'NULL'), true) AND
        coalesce(json_type(g, '$.white.uuid') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.white.username') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.white.result') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.white."@id"') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.white.rating') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND
        coalesce(json_type(g, '$.black') IN ('OBJECT', 'NULL'), true) AND
        coalesce(json_type(g, '$.black.uuid') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.black.username') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.black.result') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.black."@id"') IN ('VARCHAR', 'NULL'), true) AND
        coalesce(json_type(g, '$.black.rating') IN ('BIGINT', 'UBIGINT', 'NULL'), true))),
kc AS (
  SELECT k.*, CASE
      WHEN k.status IS NULL OR k.status <> 200 OR k.body IS NULL THEN 'status'
      WHEN NOT json_valid(k.body) OR json_type(k.body) <> 'OBJECT' THEN 'json'
      WHEN json_type(k.body, '$.games') IS NULL OR json_type(k.body, '$.games') = 'NULL' THEN 'json'
      WHEN json_type(k.body, '$.games') <> 'ARRAY' THEN 'type'
      WHEN EXISTS (SELECT 1 FROM kbad b WHERE b.url IS NOT DISTINCT FROM k.url
                   AND b.fetched_at IS NOT DISTINCT FROM k.fetched_at AND b.status IS NOT DISTINCT FROM k.status
                   AND b.body = k.body) THEN 'type'
    END AS reason
  FROM k),
acc AS (SELECT s.player, s.month, unnest(json_extract(s.body, '$.games[*]')) AS g
        FROM sel s JOIN kc ON kc.url = s.url AND kc.fetched_at = s.fetched_at AND kc.body = s.body
        WHERE kc.reason IS NULL)
SELECT player, month, json_extract_string(g, '$.uuid') AS uuid,
       json_extract_string(g, '$.url') AS url,
       CAST(json_extract(g, '$.end_time') AS BIGINT) AS end_time,
       json_extract_string(g, '$.time_class') AS time_class,
       json_extract_string(g, '$.time_control') AS time_control,
       json_extract_string(g, '$.rules') AS rules,
       CAST(json_extract(g, '$.rated') AS BOOLEAN) AS rated,
       json_extract_string(g, '$.eco') AS eco,
       json_extract_string(g, '$.tcn') AS tcn,
       json_extract_string(g, '$.pgn') AS pgn,
       json_extract_string(g, '$.fen') AS fen,
       json_extract_string(g, '$.initial_setup') AS initial_setup,
       json_extract_string(g, '$.white.uuid') AS white_uuid,
       json_extract_string(g, '$.white.username') AS white_username,
       json_extract_string(g, '$.white.result') AS white_result,
       CAST(json_extract(g, '$.white.rating') AS BIGINT) AS white_rating,
       json_extract_string(g, '$.black.uuid') AS black_uuid,
       json_extract_string(g, '$.black.username') AS black_username,
       json_extract_string(g, '$.black.result') AS black_result,
       CAST(json_extract(g, '$.black.rating') AS BIGINT) AS black_rating
FROM acc
