-- Longest run of consecutive active local days per athlete.
WITH s AS (SELECT DISTINCT * FROM activity_store),
d AS (SELECT DISTINCT athlete_id,
             CASE WHEN regexp_matches(substr(activity_timestamp, 1, 10), '^\d{4}-\d{2}-\d{2}$')
                  THEN try_strptime(substr(activity_timestamp, 1, 10), '%Y-%m-%d')::DATE END AS day
      FROM s),
g AS (SELECT athlete_id, day,
             day - (row_number() OVER (PARTITION BY athlete_id ORDER BY day))::INTEGER AS island
      FROM d WHERE day IS NOT NULL),
i AS (SELECT athlete_id, island, count(*) AS len, min(day) AS start FROM g GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY len DESC, start) AS rn FROM i)
SELECT athlete_id, (SELECT count(*) FROM g WHERE g.athlete_id = b.athlete_id) AS active_days,
       len::INTEGER AS longest_streak_days, start AS streak_start
FROM b WHERE rn = 1
