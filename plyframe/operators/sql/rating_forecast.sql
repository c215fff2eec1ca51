-- Rapid rating 30 days after each player's last rapid game, along a damped trend of daily means.
WITH dg AS (
  SELECT uuid, max(url) AS url, max(end_time) AS end_time, max(time_class) AS time_class,
         max(time_control) AS time_control, max(rules) AS rules, max(pgn) AS pgn,
         max(initial_setup) AS initial_setup,
         max(white_uuid) AS white_uuid, max(white_username) AS white_username,
         max(white_result) AS white_result, max(white_rating) AS white_rating,
         max(black_uuid) AS black_uuid, max(black_username) AS black_username,
         max(black_result) AS black_result, max(black_rating) AS black_rating
  FROM games WHERE uuid IS NOT NULL GROUP BY uuid),
pl AS (SELECT DISTINCT player FROM games WHERE player IS NOT NULL),
played AS (
  SELECT pl.player, true AS is_white, dg.white_result AS your_result, dg.*
  FROM dg JOIN pl ON dg.white_username = pl.player
  UNION ALL
  SELECT pl.player, false, dg.black_result, dg.*
  FROM dg JOIN pl ON dg.black_username = pl.player
  WHERE dg.white_username IS DISTINCT FROM dg.black_username),
r AS (SELECT player, uuid, end_time, CASE WHEN is_white THEN white_rating ELSE black_rating END AS rating
      FROM played WHERE time_class = 'rapid' OR (time_class IS NULL AND starts_with(time_control, '600'))),
d AS (SELECT player, CAST(floor(end_time / 86400) AS INTEGER) AS day, avg(rating) AS level, count(*) AS n
      FROM r WHERE rating IS NOT NULL AND end_time IS NOT NULL GROUP BY 1, 2),
l AS (SELECT player, max(day) AS last_day, max_by(level, day) AS last_level, sum(n) AS games FROM d GROUP BY player),
f AS (SELECT l.player, l.games, l.last_day, l.last_level, l.last_day - min(d.day) AS span,
             regr_slope(d.level, CAST(d.day - l.last_day AS DOUBLE)) AS slope
      FROM d JOIN l USING (player) WHERE l.last_day - d.day <= 180 GROUP BY l.player, l.games, l.last_day, l.last_level),
t AS (SELECT *, CASE WHEN span >= 30 THEN slope * span / (span + 60.0) ELSE 0.0 END AS trend FROM f)
SELECT player, CAST(games AS BIGINT) AS games, DATE '1970-01-01' + last_day AS last_day, last_level AS last_rating,
       trend AS slope_per_day, DATE '1970-01-01' + last_day + 30 AS forecast_day,
       last_level + trend * 30 AS forecast_rating
FROM t
