-- Archive URLs of each player's latest index with month keys.
WITH li AS (
  SELECT player, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM archive_index) WHERE rn = 1),
lp AS (
  SELECT player, CAST(json_extract_string(body, '$.archives[*]') AS VARCHAR[]) AS archives FROM li
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.archives') = 'ARRAY'),
urls AS (SELECT DISTINCT player, unnest(archives) AS url FROM lp),
au AS (SELECT player, url, (list_extract(string_split(url, '/'), -2) || '_' || list_extract(string_split(url, '/'), -1)) AS month FROM urls)
SELECT player, url, month FROM au
