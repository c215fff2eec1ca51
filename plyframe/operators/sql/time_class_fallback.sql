-- Resolved time class of every row.
SELECT uuid, time_class, time_control,
       coalesce(time_class, CASE WHEN starts_with(time_control, '600') THEN 'rapid' END) AS class
FROM games
