-- Chosen header tags of every row with a uuid.
SELECT uuid, CASE WHEN regexp_matches(pgn, '(?m)^\[ECO "(.*)"\][ \t\r]*$') THEN regexp_extract(pgn, '(?m)^\[ECO "(.*)"\][ \t\r]*$', 1) END AS eco, CASE WHEN regexp_matches(pgn, '(?m)^\[Opening "(.*)"\][ \t\r]*$') THEN regexp_extract(pgn, '(?m)^\[Opening "(.*)"\][ \t\r]*$', 1) END AS opening,
       CASE WHEN regexp_matches(pgn, '(?m)^\[TimeControl "(.*)"\][ \t\r]*$') THEN regexp_extract(pgn, '(?m)^\[TimeControl "(.*)"\][ \t\r]*$', 1) END AS time_control_tag,
       CASE WHEN regexp_matches(CASE WHEN regexp_matches(pgn, '(?m)^\[WhiteElo "(.*)"\][ \t\r]*$') THEN regexp_extract(pgn, '(?m)^\[WhiteElo "(.*)"\][ \t\r]*$', 1) END, '^[0-9]+$') THEN CAST(CASE WHEN regexp_matches(pgn, '(?m)^\[WhiteElo "(.*)"\][ \t\r]*$') THEN regexp_extract(pgn, '(?m)^\[WhiteElo "(.*)"\][ \t\r]*$', 1) END AS BIGINT) END AS white_elo
FROM games WHERE uuid IS NOT NULL
