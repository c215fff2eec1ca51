-- Store rows where a tracked registry name plays either side.
SELECT g.player, g.uuid, g.white_username, g.black_username
FROM games g
WHERE g.white_username IN (SELECT username FROM players WHERE tracked)
   OR g.black_username IN (SELECT username FROM players WHERE tracked)
