-- Trailing seven-day distance and activity count per athlete and active day.
WITH s AS (SELECT DISTINCT * FROM activity_store),
d AS (SELECT athlete_id,
             CASE WHEN regexp_matches(substr(activity_timestamp, 1, 10), '^\d{4}-\d{2}-\d{2}$')
                  THEN try_strptime(substr(activity_timestamp, 1, 10), '%Y-%m-%d')::DATE END AS day,
             activity_distance
      FROM s),
t AS (SELECT athlete_id, day, coalesce(sum(activity_distance), 0)::DOUBLE AS day_distance,
             count(*) AS n FROM d WHERE day IS NOT NULL GROUP BY ALL)
SELECT a.athlete_id, a.day AS activity_date, a.day_distance,
       sum(b.day_distance) AS distance_7d, sum(b.n)::BIGINT AS activities_7d
FROM t a JOIN t b ON a.athlete_id = b.athlete_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.athlete_id, a.day, a.day_distance
