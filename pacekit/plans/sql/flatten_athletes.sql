-- Valid distinct profiles as athlete id and 'first last' full name.
WITH p AS (SELECT DISTINCT ON (response_id) response_id, account_id, fetched_at, body
           FROM api_responses
           WHERE endpoint = 'athlete' AND status = 200
             AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false))
SELECT json_extract(body, '$.id')::BIGINT AS athlete_id,
       json_extract_string(body, '$.firstname') || ' ' || json_extract_string(body, '$.lastname')
         AS athlete_full_name,
       response_id, account_id, fetched_at
FROM p
WHERE json_type(body, '$.id') IN ('UBIGINT', 'BIGINT')
  AND json_type(body, '$.firstname') = 'VARCHAR' AND json_type(body, '$.lastname') = 'VARCHAR'
