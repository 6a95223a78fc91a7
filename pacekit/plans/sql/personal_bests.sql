-- Longest activity per athlete and type, ties to the smallest activity_id.
WITH s AS (SELECT DISTINCT * FROM activity_store
           WHERE activity_type IS NOT NULL AND activity_distance IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, activity_type
                                   ORDER BY activity_distance DESC, activity_id) AS rn FROM s)
SELECT athlete_id, activity_type, activity_distance AS best_distance, activity_id,
       activity_timestamp
FROM r WHERE rn = 1
