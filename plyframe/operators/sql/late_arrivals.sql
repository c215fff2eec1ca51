-- Store rows stored over 30 days late or filed under another month.
SELECT player, month, uuid, end_time, fetched_at,
       CAST(floor((epoch(fetched_at) - end_time) / 86400) AS BIGINT) AS lag_days,
       strftime((DATE '1970-01-01' + CAST(floor(end_time / 86400) AS INTEGER)), '%Y_%m') <> month AS wrong_month
FROM games WHERE end_time IS NOT NULL
  AND (epoch(fetched_at) - end_time > 30 * 86400 OR strftime((DATE '1970-01-01' + CAST(floor(end_time / 86400) AS INTEGER)), '%Y_%m') <> month)
