-- Newest listed archive of each player as last fetched with status 200.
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
newest AS (SELECT player, max(url) AS url FROM au GROUP BY player)
SELECT n.player, (list_extract(string_split(n.url, '/'), -2) || '_' || list_extract(string_split(n.url, '/'), -1)) AS month, n.url, p.body FROM newest n
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS r
      FROM archive_payloads WHERE status = 200) WHERE r = 1) p ON p.url = n.url
