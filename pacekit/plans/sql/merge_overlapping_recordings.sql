WITH recordings AS (
    SELECT athlete_id, activity_duration_seconds AS seconds,
           try_strptime(activity_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS start_at
    FROM (SELECT DISTINCT * FROM activity_store)
    WHERE regexp_full_match(activity_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND activity_duration_seconds > 0),
spans AS (
    SELECT athlete_id, seconds, start_at, start_at + to_seconds(seconds) AS end_at FROM recordings WHERE start_at IS NOT NULL),
marked AS (
    SELECT *, start_at >= coalesce(max(end_at) OVER (
        PARTITION BY athlete_id ORDER BY start_at, end_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start_at) AS opens
    FROM spans),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY athlete_id ORDER BY start_at, end_at ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT athlete_id, min(start_at) AS session_start, max(end_at) AS session_end, count(*) AS recordings,
       sum(seconds)::BIGINT AS recorded_seconds, date_diff('second', min(start_at), max(end_at)) AS session_seconds
FROM numbered GROUP BY athlete_id, session
