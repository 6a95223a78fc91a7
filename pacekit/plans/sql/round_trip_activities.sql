-- Activities whose end lies within 200 m (haversine, R = 6371008.8 m) of the start.
WITH s AS (SELECT DISTINCT * FROM activity_store
           WHERE activity_begin_latitude IS NOT NULL AND activity_begin_longitude IS NOT NULL
             AND activity_end_latitude IS NOT NULL AND activity_end_longitude IS NOT NULL),
g AS (SELECT activity_id, athlete_id, activity_type,
             2 * 6371008.8 * asin(least(1.0, sqrt(
               pow(sin(radians(activity_end_latitude - activity_begin_latitude) / 2), 2)
               + cos(radians(activity_begin_latitude)) * cos(radians(activity_end_latitude))
                 * pow(sin(radians(activity_end_longitude - activity_begin_longitude) / 2), 2))))
               AS gap_m
      FROM s)
SELECT * FROM g WHERE gap_m < 200
