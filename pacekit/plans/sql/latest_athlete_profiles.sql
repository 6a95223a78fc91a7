-- One current name per athlete, with how often and when it was seen.
SELECT athlete_id, arg_max(athlete_full_name, (fetched_at, response_id)) AS athlete_full_name,
       count(*) AS profiles, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {flatten_athletes} GROUP BY athlete_id
