-- Every flat activity with its athlete's current name.
WITH names AS (SELECT athlete_id,
                      arg_max(athlete_full_name, (fetched_at, response_id)) AS athlete_full_name
               FROM {flatten_athletes} GROUP BY athlete_id)
SELECT a.response_id, a.position, a.activity_id, a.athlete_id, n.athlete_full_name
FROM {flatten_activities} a LEFT JOIN names n ON a.athlete_id = n.athlete_id
