-- Activities with two or more flat rows: copies, distinct versions, first and last fetch.
WITH f AS (SELECT * FROM {flatten_activities} WHERE activity_id IS NOT NULL)
SELECT activity_id, count(*) AS copies,
       count(DISTINCT (activity_name, athlete_id, activity_type, activity_timestamp,
                       activity_distance, activity_duration_seconds, activity_elevation_high,
                       activity_elevation_low, activity_avg_speed, activity_max_speed,
                       activity_begin_latitude, activity_begin_longitude,
                       activity_end_latitude, activity_end_longitude)) AS versions,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM f GROUP BY activity_id HAVING count(*) >= 2
