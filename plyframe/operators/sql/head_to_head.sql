-- Games, wins and draws for every pair of usernames who met.
WITH dg AS (
  SELECT uuid, max(url) AS url, max(end_time) AS end_time, max(time_class) AS time_class,
         max(time_control) AS time_control, max(rules) AS rules, max(pgn) AS pgn,
         max(initial_setup) AS initial_setup,
         max(white_uuid) AS white_uuid, max(white_username) AS white_username,
         max(white_result) AS white_result, max(white_rating) AS white_rating,
         max(black_uuid) AS black_uuid, max(black_username) AS black_username,
         max(black_result) AS black_result, max(black_rating) AS black_rating
  FROM games WHERE uuid IS NOT NULL GROUP BY uuid),
p AS (SELECT least(white_username, black_username) AS player_a, greatest(white_username, black_username) AS player_b,
             CASE WHEN white_username <= black_username THEN white_result ELSE black_result END = 'win' AS wa,
             CASE WHEN white_username <= black_username THEN black_result ELSE white_result END = 'win' AS wb
      FROM dg WHERE white_username IS NOT NULL AND black_username IS NOT NULL)
SELECT player_a, player_b, count(*) AS games, count(*) FILTER (WHERE wa) AS wins_a,
       count(*) FILTER (WHERE wb) AS wins_b,
       count(*) FILTER (WHERE NOT coalesce(wa, false) AND NOT coalesce(wb, false)) AS draws
FROM p GROUP BY ALL
