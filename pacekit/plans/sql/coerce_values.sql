-- Flat activities in their load types (ids of 11 digits stay BIGINT, the rest INTEGER).
SELECT activity_id, activity_name, athlete_id::INTEGER AS athlete_id, activity_type,
       activity_timestamp, activity_distance,
       activity_duration_seconds::INTEGER AS activity_duration_seconds,
       activity_elevation_high, activity_elevation_low, activity_avg_speed, activity_max_speed,
       activity_begin_latitude, activity_begin_longitude, activity_end_latitude,
       activity_end_longitude
FROM {flatten_activities}
