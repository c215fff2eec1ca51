-- Month key, year and month of each payload URL.
SELECT url, (list_extract(string_split(url, '/'), -2) || '_' || list_extract(string_split(url, '/'), -1)) AS month_key,
  CASE WHEN regexp_matches(list_extract(string_split(url, '/'), -2), '^[0-9]+$')
       THEN TRY_CAST(list_extract(string_split(url, '/'), -2) AS INTEGER) END AS year,
  CASE WHEN regexp_matches(list_extract(string_split(url, '/'), -1), '^[0-9]+$')
       THEN TRY_CAST(list_extract(string_split(url, '/'), -1) AS INTEGER) END AS month
FROM (SELECT DISTINCT url FROM archive_payloads)
