-- Published rows of athletes who still have a connected account or no account row.
WITH revoked AS (SELECT athlete_id FROM accounts GROUP BY athlete_id
                 HAVING count(*) = count(deauthorized_at))
SELECT * FROM activity_store WHERE athlete_id NOT IN (SELECT athlete_id FROM revoked)
