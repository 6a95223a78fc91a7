-- The ten athletes with the greatest total distance, ties to the smaller id.
WITH s AS (SELECT DISTINCT * FROM activity_store),
t AS (SELECT athlete_id, sum(activity_distance) AS total_distance FROM s GROUP BY athlete_id
      HAVING sum(activity_distance) IS NOT NULL)
SELECT (row_number() OVER (ORDER BY total_distance DESC, athlete_id))::INTEGER AS rank,
       athlete_id, total_distance
FROM t ORDER BY total_distance DESC, athlete_id LIMIT 10
