-- Athletes active per first-activity month cohort and month.
WITH s AS (SELECT DISTINCT * FROM activity_store WHERE activity_timestamp IS NOT NULL),
a AS (SELECT DISTINCT athlete_id, substr(activity_timestamp, 1, 7) AS month FROM s),
c AS (SELECT athlete_id, min(month) AS cohort FROM a GROUP BY athlete_id),
z AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT c.cohort, a.month,
       ((substr(a.month, 1, 4)::INTEGER * 12 + substr(a.month, 6, 2)::INTEGER)
        - (substr(c.cohort, 1, 4)::INTEGER * 12 + substr(c.cohort, 6, 2)::INTEGER))::INTEGER
         AS months_since,
       z.cohort_size, count(*) AS active_athletes
FROM a JOIN c USING (athlete_id) JOIN z USING (cohort)
GROUP BY c.cohort, a.month, z.cohort_size
