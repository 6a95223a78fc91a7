-- new / store_only / unchanged / changed per activity between the store and the newest API rows.
WITH f AS (SELECT * FROM {flatten_activities} WHERE activity_id IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id
                     ORDER BY fetched_at DESC, response_id DESC, position) AS rn FROM f) WHERE rn = 1),
s AS (SELECT * FROM activity_store),
ids AS (SELECT activity_id FROM l UNION SELECT activity_id FROM s)
SELECT i.activity_id,
  CASE WHEN i.activity_id NOT IN (SELECT activity_id FROM s) THEN 'new'
       WHEN i.activity_id NOT IN (SELECT activity_id FROM l) THEN 'store_only'
       WHEN EXISTS (SELECT 1 FROM s JOIN l ON s.activity_id = l.activity_id
                    WHERE s.activity_id = i.activity_id
                      AND s.activity_name IS NOT DISTINCT FROM l.activity_name
                      AND s.athlete_id IS NOT DISTINCT FROM l.athlete_id
                      AND s.activity_type IS NOT DISTINCT FROM l.activity_type
                      AND s.activity_timestamp IS NOT DISTINCT FROM l.activity_timestamp
                      AND s.activity_distance IS NOT DISTINCT FROM l.activity_distance
                      AND s.activity_duration_seconds IS NOT DISTINCT FROM l.activity_duration_seconds
                      AND s.activity_elevation_high IS NOT DISTINCT FROM l.activity_elevation_high
                      AND s.activity_elevation_low IS NOT DISTINCT FROM l.activity_elevation_low
                      AND s.activity_avg_speed IS NOT DISTINCT FROM l.activity_avg_speed
                      AND s.activity_max_speed IS NOT DISTINCT FROM l.activity_max_speed
                      AND s.activity_begin_latitude IS NOT DISTINCT FROM l.activity_begin_latitude
                      AND s.activity_begin_longitude IS NOT DISTINCT FROM l.activity_begin_longitude
                      AND s.activity_end_latitude IS NOT DISTINCT FROM l.activity_end_latitude
                      AND s.activity_end_longitude IS NOT DISTINCT FROM l.activity_end_longitude)
       THEN 'unchanged' ELSE 'changed' END AS change
FROM ids i
