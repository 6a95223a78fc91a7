-- Each athlete's activity count and share per type.
WITH s AS (SELECT DISTINCT * FROM activity_store),
c AS (SELECT athlete_id, activity_type, count(*) AS activities FROM s GROUP BY ALL)
SELECT athlete_id, activity_type, activities,
       activities / sum(activities) OVER (PARTITION BY athlete_id) AS share
FROM c
