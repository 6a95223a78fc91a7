-- Activities per type and one-kilometre distance bin.
WITH s AS (SELECT DISTINCT * FROM activity_store
           WHERE activity_distance IS NOT NULL AND activity_distance >= 0
             AND NOT isnan(activity_distance))
SELECT activity_type, floor(activity_distance / 1000)::BIGINT AS bin_km, count(*) AS activities
FROM s GROUP BY ALL
