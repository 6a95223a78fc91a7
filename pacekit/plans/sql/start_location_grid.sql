-- Activities and athletes per 0.1-degree start cell.
WITH s AS (SELECT DISTINCT * FROM activity_store
           WHERE activity_begin_latitude IS NOT NULL AND activity_begin_longitude IS NOT NULL)
SELECT floor(activity_begin_latitude * 10)::INTEGER AS cell_lat,
       floor(activity_begin_longitude * 10)::INTEGER AS cell_lon,
       count(*) AS activities, count(DISTINCT athlete_id) AS athletes
FROM s GROUP BY ALL
