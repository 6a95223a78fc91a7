-- Per athlete and Monday-started week of the local date written in the timestamp.
WITH s AS (SELECT DISTINCT * FROM activity_store),
d AS (SELECT *, CASE WHEN regexp_matches(substr(activity_timestamp, 1, 10), '^\d{4}-\d{2}-\d{2}$')
                     THEN try_strptime(substr(activity_timestamp, 1, 10), '%Y-%m-%d')::DATE END AS day
      FROM s)
SELECT athlete_id, date_trunc('week', day)::DATE AS week_start,
       count(*) AS activities,
       coalesce(sum(activity_distance), 0)::DOUBLE AS distance,
       coalesce(sum(activity_duration_seconds), 0)::BIGINT AS duration_seconds
FROM d WHERE day IS NOT NULL GROUP BY ALL
