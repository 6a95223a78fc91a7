-- Monthly distance podium per type with shared ranks.
WITH s AS (SELECT DISTINCT * FROM activity_store
           WHERE activity_timestamp IS NOT NULL AND activity_type IS NOT NULL),
m AS (SELECT substr(activity_timestamp, 1, 7) AS month, activity_type, athlete_id,
             sum(activity_distance) AS distance
      FROM s GROUP BY ALL HAVING sum(activity_distance) IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY month, activity_type ORDER BY distance DESC) AS rank
      FROM m)
SELECT month, activity_type, rank::INTEGER AS rank, athlete_id, distance FROM r WHERE rank <= 3
