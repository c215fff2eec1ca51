-- Row and defect counts per store player-month.
WITH d AS (SELECT player, month, count(*) AS n FROM (SELECT DISTINCT * FROM games) GROUP BY ALL)
SELECT g.player, g.month, count(*) AS rows,
       count(*) FILTER (WHERE uuid IS NULL) AS null_uuid,
       count(*) - any_value(d.n) AS repeats,
       count(*) FILTER (WHERE pgn IS NULL OR pgn = '') AS no_pgn,
       count(*) FILTER (WHERE end_time IS NOT NULL AND strftime((DATE '1970-01-01' + CAST(floor(end_time / 86400) AS INTEGER)), '%Y_%m') <> g.month) AS wrong_month,
       count(*) FILTER (WHERE g.player IS DISTINCT FROM white_username AND g.player IS DISTINCT FROM black_username) AS not_participant,
       count(*) FILTER (WHERE time_class IS NULL) AS null_class
FROM games g JOIN d ON d.player = g.player AND d.month = g.month
GROUP BY g.player, g.month
