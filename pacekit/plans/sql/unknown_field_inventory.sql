-- Every top-level key of objects on distinct pages: records holding it, null values, read or not.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
p AS (SELECT body FROM r WHERE endpoint = 'activities' AND status = 200
        AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)),
e AS (SELECT unnest(json_extract(body, '$[*]')) AS rec FROM p),
k AS (SELECT rec, unnest(json_keys(rec)) AS key_name FROM e WHERE json_type(rec) = 'OBJECT')
SELECT key_name, count(*) AS records,
       count(*) FILTER (WHERE json_type(rec, '$."' || key_name || '"') = 'NULL') AS null_records,
       key_name IN ('id', 'name', 'athlete', 'type', 'start_date_local', 'distance',
                    'elapsed_time', 'elev_high', 'elev_low', 'average_speed', 'max_speed',
                    'start_latlng', 'end_latlng') AS used
FROM k GROUP BY key_name
