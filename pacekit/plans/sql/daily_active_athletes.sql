-- Active athletes and activities per local day.
WITH s AS (SELECT DISTINCT * FROM activity_store),
d AS (SELECT athlete_id,
             CASE WHEN regexp_matches(substr(activity_timestamp, 1, 10), '^\d{4}-\d{2}-\d{2}$')
                  THEN try_strptime(substr(activity_timestamp, 1, 10), '%Y-%m-%d')::DATE END AS day
      FROM s)
SELECT day AS activity_date, count(DISTINCT athlete_id) AS athletes, count(*) AS activities
FROM d WHERE day IS NOT NULL GROUP BY day
