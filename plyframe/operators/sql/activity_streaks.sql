-- Longest run of consecutive UTC days with a played game, its start, and active days.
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
  SELECT pl.player, true AS is_white, dg.black_username AS opponent,
         dg.white_rating AS your_rating, dg.black_rating AS opp_rating,
         dg.white_result AS your_result, dg.black_result AS opp_result, dg.*
  FROM dg JOIN pl ON dg.white_username = pl.player
  UNION ALL
  SELECT pl.player, false, dg.white_username, dg.black_rating, dg.white_rating,
         dg.black_result, dg.white_result, dg.*
  FROM dg JOIN pl ON dg.black_username = pl.player
  WHERE dg.white_username IS DISTINCT FROM dg.black_username),
d AS (SELECT DISTINCT player, DATE '1970-01-01' + CAST(floor(end_time / 86400) AS INTEGER) AS day
      FROM played WHERE end_time IS NOT NULL),
i AS (SELECT player, day, day - CAST(row_number() OVER (PARTITION BY player ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT player, island, count(*) AS length, min(day) AS start_day FROM i GROUP BY 1, 2)
SELECT player, sum(length)::BIGINT AS active_days, max(length) AS longest,
       first(start_day ORDER BY length DESC, start_day) AS start_day
FROM r GROUP BY player
