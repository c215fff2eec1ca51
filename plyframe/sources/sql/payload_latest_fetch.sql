-- Newest fetch of each archive URL.
SELECT url, player, fetched_at, status, body, fetches FROM (
  SELECT *, count(*) OVER (PARTITION BY url) AS fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, (status = 200) DESC NULLS LAST,
                            body IS NOT NULL DESC, body DESC) AS rn
  FROM archive_payloads) WHERE rn = 1
