-- Rows with and without game text per archive owner.
SELECT player,
       count(*) FILTER (WHERE pgn IS NOT NULL AND pgn <> '') AS with_pgn,
       count(*) FILTER (WHERE pgn IS NULL OR pgn = '') AS without_pgn
FROM games GROUP BY player
