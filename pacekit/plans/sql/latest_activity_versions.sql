-- Newest flat row per activity (latest fetch, greatest response, first position) and copies.
WITH f AS (SELECT * FROM {flatten_activities} WHERE activity_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY activity_id
                                   ORDER BY fetched_at DESC, response_id DESC, position) AS rn,
             count(*) OVER (PARTITION BY activity_id) AS copies FROM f)
SELECT activity_id, activity_name, athlete_id, activity_type, activity_timestamp,
       activity_distance, activity_duration_seconds, activity_elevation_high,
       activity_elevation_low, activity_avg_speed, activity_max_speed,
       activity_begin_latitude, activity_begin_longitude, activity_end_latitude,
       activity_end_longitude, fetched_at, copies
FROM r WHERE rn = 1
