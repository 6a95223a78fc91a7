WITH days AS (
    SELECT athlete_id, try_cast(left(activity_timestamp, 10) AS DATE) AS activity_date,
           coalesce(sum(activity_duration_seconds), 0) / 3600.0 AS load_hours
    FROM (SELECT DISTINCT * FROM activity_store)
    WHERE regexp_matches(activity_timestamp, '^\d{4}-\d{2}-\d{2}') AND try_cast(left(activity_timestamp, 10) AS DATE) IS NOT NULL
    GROUP BY ALL)
SELECT d.athlete_id, d.activity_date, any_value(d.load_hours)::DOUBLE AS load_hours,
       sum(e.load_hours / 42 * pow(41 / 42.0, d.activity_date - e.activity_date))::DOUBLE AS fitness,
       sum(e.load_hours / 7 * pow(6 / 7.0, d.activity_date - e.activity_date))::DOUBLE AS fatigue
FROM days d JOIN days e ON e.athlete_id = d.athlete_id AND e.activity_date <= d.activity_date
GROUP BY d.athlete_id, d.activity_date
