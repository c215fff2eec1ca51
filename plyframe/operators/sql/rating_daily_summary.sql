-- Per player, class and UTC day: games and first, last, lowest, highest own rating.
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
v AS (SELECT player,
             coalesce(time_class, CASE WHEN starts_with(time_control, '600') THEN 'rapid' END) AS class,
             DATE '1970-01-01' + CAST(floor(end_time / 86400) AS INTEGER) AS day,
             end_time, uuid, your_rating FROM played)
SELECT player, class, day, count(*) AS games,
       first(your_rating ORDER BY end_time, uuid) AS first_rating,
       first(your_rating ORDER BY end_time DESC, uuid DESC) AS last_rating,
       min(your_rating) AS min_rating, max(your_rating) AS max_rating
FROM v GROUP BY player, class, day
