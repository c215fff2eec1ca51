-- Every ply with its normalised score.
WITH dg AS (
  SELECT uuid, max(url) AS url, max(end_time) AS end_time, max(time_class) AS time_class,
         max(time_control) AS time_control, max(rules) AS rules, max(pgn) AS pgn,
         max(initial_setup) AS initial_setup,
         max(white_uuid) AS white_uuid, max(white_username) AS white_username,
         max(white_result) AS white_result, max(white_rating) AS white_rating,
         max(black_uuid) AS black_uuid, max(black_username) AS black_username,
         max(black_result) AS black_result, max(black_rating) AS black_rating
  FROM games WHERE uuid IS NOT NULL GROUP BY uuid),
dgt AS (SELECT * FROM dg WHERE pgn IS NOT NULL AND pgn <> ''),
t0 AS (SELECT uuid, regexp_replace(regexp_replace(regexp_replace(regexp_replace(pgn,
      '(?m)^\[[^\r\n]*\][ \t\r]*$', ' ', 'g'), '\{[^}]*\}', ' ', 'g'), ';[^\r\n]*', ' ', 'g'),
      '\$[0-9]+', ' ', 'g') AS t FROM dgt),
t1 AS (SELECT uuid, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(t, '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g') AS t FROM t0),
t2 AS (SELECT uuid, list_filter(list_transform(list_filter(
         regexp_extract_all(regexp_replace(t, '[0-9]+\.+', ' ', 'g'), '[^\s()]+'),
         lambda x: x NOT IN ('1-0', '0-1', '1/2-1/2', '*')), lambda x: regexp_replace(x, '[!?]+$', '')),
         lambda x: x <> '') AS toks FROM t1),
plies AS (SELECT uuid, unnest(range(0, len(toks))) AS move_index, unnest(toks) AS san FROM t2),
sc AS (
  SELECT uuid, move_index,
         CASE WHEN score_value IS NULL THEN NULL WHEN score_type = 'cp' THEN score_value
              WHEN score_value > 0 THEN 2000 ELSE -2000 END AS cp
  FROM (SELECT *, row_number() OVER (PARTITION BY uuid, move_index
                  ORDER BY depth DESC, scored_at DESC, score_value DESC NULLS LAST) AS rn
        FROM ply_scores) WHERE rn = 1)
SELECT p.uuid, p.move_index, p.san, sc.cp FROM plies p LEFT JOIN sc USING (uuid, move_index)
