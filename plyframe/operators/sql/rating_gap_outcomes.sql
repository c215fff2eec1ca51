-- Games and mean score per 100-point band of own minus opponent rating.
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
  WHERE dg.white_username IS DISTINCT FROM dg.black_username)
SELECT CAST(floor((your_rating - opp_rating) / 100.0) * 100 AS BIGINT) AS band,
       count(*) AS games,
       avg(CASE WHEN your_result = 'win' THEN 1.0
                WHEN coalesce(opp_result, '') <> 'win' AND your_result IN
                     ('agreed', 'repetition', 'stalemate', 'insufficient', '50move', 'timevsinsufficient')
                THEN 0.5 ELSE 0.0 END) AS score
FROM played WHERE your_rating IS NOT NULL AND opp_rating IS NOT NULL
GROUP BY 1
