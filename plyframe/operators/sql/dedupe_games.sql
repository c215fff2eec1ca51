-- One row per distinct game: largest non-null value per field, owners and copies.
SELECT uuid, max(url) AS url, max(end_time) AS end_time, max(time_class) AS time_class,
       max(time_control) AS time_control, max(pgn) AS pgn,
       max(white_username) AS white_username, max(white_rating) AS white_rating,
       max(black_username) AS black_username, max(black_rating) AS black_rating,
       count(DISTINCT player) AS owners, count(*) AS copies
FROM games WHERE uuid IS NOT NULL GROUP BY uuid
