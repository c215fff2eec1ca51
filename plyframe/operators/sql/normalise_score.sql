-- Best stored score per ply in centipawns and pawns.
WITH sc AS (
  SELECT uuid, move_index,
         CASE WHEN score_value IS NULL THEN NULL WHEN score_type = 'cp' THEN score_value
              WHEN score_value > 0 THEN 2000 ELSE -2000 END AS cp
  FROM (SELECT *, row_number() OVER (PARTITION BY uuid, move_index
                  ORDER BY depth DESC, scored_at DESC, score_value DESC NULLS LAST) AS rn
        FROM ply_scores) WHERE rn = 1)
SELECT uuid, move_index, cp, cp / 100.0 AS pawns FROM sc
