-- Per athlete over distinct published rows: counts, sums, distinct types, first and last start.
WITH s AS (SELECT DISTINCT * FROM activity_store)
SELECT athlete_id,
       count(*) AS activities,
       sum(activity_distance) AS total_distance,
       sum(activity_duration_seconds)::BIGINT AS total_duration_seconds,
       sum(activity_elevation_high - activity_elevation_low) AS total_climb,
       count(DISTINCT activity_type) AS activity_types,
       min(activity_timestamp) AS first_activity,
       max(activity_timestamp) AS last_activity
FROM s GROUP BY athlete_id
