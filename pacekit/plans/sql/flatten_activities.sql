-- Valid records of distinct successful activities pages as flat rows.
WITH p AS (SELECT DISTINCT ON (response_id) response_id, fetched_at, body FROM api_responses
           WHERE endpoint = 'activities' AND status = 200
             AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)),
e AS (SELECT response_id, fetched_at, unnest(json_extract(body, '$[*]')) AS rec,
             (generate_subscripts(json_extract(body, '$[*]'), 1) - 1)::INTEGER AS position
      FROM p),
v AS (SELECT * FROM e WHERE json_type(rec) = 'OBJECT'
  AND json_type(rec, '$.id') IN ('UBIGINT', 'BIGINT', 'NULL')
  AND json_type(rec, '$.name') IN ('VARCHAR', 'NULL')
  AND json_type(rec, '$.type') IN ('VARCHAR', 'NULL')
  AND json_type(rec, '$.start_date_local') IN ('VARCHAR', 'NULL')
  AND json_type(rec, '$.distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
  AND json_type(rec, '$.elapsed_time') IN ('UBIGINT', 'BIGINT', 'NULL')
  AND json_type(rec, '$.elev_high') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
  AND json_type(rec, '$.elev_low') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
  AND json_type(rec, '$.average_speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
  AND json_type(rec, '$.max_speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
  AND json_type(rec, '$.athlete') = 'OBJECT'
  AND json_type(rec, '$.athlete.id') IN ('UBIGINT', 'BIGINT', 'NULL')
  AND json_type(rec, '$.start_latlng') = 'ARRAY' AND json_array_length(rec, '$.start_latlng') >= 2
  AND json_type(rec, '$.start_latlng[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND json_type(rec, '$.start_latlng[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND json_type(rec, '$.end_latlng') = 'ARRAY' AND json_array_length(rec, '$.end_latlng') >= 2
  AND json_type(rec, '$.end_latlng[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND json_type(rec, '$.end_latlng[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT json_extract(rec, '$.id')::BIGINT AS activity_id,
       json_extract_string(rec, '$.name') AS activity_name,
       json_extract(rec, '$.athlete.id')::BIGINT AS athlete_id,
       json_extract_string(rec, '$.type') AS activity_type,
       json_extract_string(rec, '$.start_date_local') AS activity_timestamp,
       json_extract(rec, '$.distance')::DOUBLE AS activity_distance,
       json_extract(rec, '$.elapsed_time')::BIGINT AS activity_duration_seconds,
       json_extract(rec, '$.elev_high')::DOUBLE AS activity_elevation_high,
       json_extract(rec, '$.elev_low')::DOUBLE AS activity_elevation_low,
       json_extract(rec, '$.average_speed')::DOUBLE AS activity_avg_speed,
       json_extract(rec, '$.max_speed')::DOUBLE AS activity_max_speed,
       json_extract(rec, '$.start_latlng[0]')::DOUBLE AS activity_begin_latitude,
       json_extract(rec, '$.start_latlng[1]')::DOUBLE AS activity_begin_longitude,
       json_extract(rec, '$.end_latlng[0]')::DOUBLE AS activity_end_latitude,
       json_extract(rec, '$.end_latlng[1]')::DOUBLE AS activity_end_longitude,
       response_id, position, fetched_at
FROM v
