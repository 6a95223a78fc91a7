-- Per month (first 7 characters of the start) and type.
WITH s AS (SELECT DISTINCT * FROM activity_store)
SELECT substr(activity_timestamp, 1, 7) AS month, activity_type,
       count(*) AS activities, count(DISTINCT athlete_id) AS athletes,
       coalesce(sum(activity_distance), 0)::DOUBLE AS distance
FROM s WHERE activity_timestamp IS NOT NULL GROUP BY ALL
