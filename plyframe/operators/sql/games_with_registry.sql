-- Registry ids of both sides of each distinct game.
WITH dg AS (
  SELECT uuid, max(url) AS url, max(end_time) AS end_time, max(time_class) AS time_class,
         max(time_control) AS time_control, max(rules) AS rules, max(pgn) AS pgn,
         max(initial_setup) AS initial_setup,
         max(white_uuid) AS white_uuid, max(white_username) AS white_username,
         max(white_result) AS white_result, max(white_rating) AS white_rating,
         max(black_uuid) AS black_uuid, max(black_username) AS black_username,
         max(black_result) AS black_result, max(black_rating) AS black_rating
  FROM games WHERE uuid IS NOT NULL GROUP BY uuid),
reg AS (SELECT player_uuid, min(player_id) AS player_id FROM players WHERE player_uuid IS NOT NULL GROUP BY 1)
SELECT dg.uuid, w.player_id AS white_id, b.player_id AS black_id,
       CAST((w.player_id IS NOT NULL)::INT + (b.player_id IS NOT NULL)::INT AS INTEGER) AS known_sides
FROM dg LEFT JOIN reg w ON w.player_uuid = dg.white_uuid LEFT JOIN reg b ON b.player_uuid = dg.black_uuid
