-- Athletes with flat activities but no valid profile, and whether an account knows them.
SELECT a.athlete_id, count(*) AS activities,
       a.athlete_id IN (SELECT athlete_id FROM accounts) AS known_account
FROM {flatten_activities} a
WHERE a.athlete_id IS NOT NULL
  AND a.athlete_id NOT IN (SELECT athlete_id FROM {flatten_athletes} WHERE athlete_id IS NOT NULL)
GROUP BY a.athlete_id
