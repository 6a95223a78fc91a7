-- Typed fields of distinct successful profile responses; wrong JSON types read as NULL.
WITH p AS (SELECT DISTINCT ON (response_id) response_id, account_id, fetched_at, body
           FROM api_responses
           WHERE endpoint = 'athlete' AND status = 200
             AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false))
SELECT response_id, account_id, fetched_at,
       CASE WHEN json_type(body, '$.id') IN ('UBIGINT', 'BIGINT') THEN json_extract(body, '$.id')::BIGINT END AS athlete_id,
       CASE WHEN json_type(body, '$.username') = 'VARCHAR' THEN json_extract_string(body, '$.username') END AS username,
       CASE WHEN json_type(body, '$.firstname') = 'VARCHAR' THEN json_extract_string(body, '$.firstname') END AS firstname,
       CASE WHEN json_type(body, '$.lastname') = 'VARCHAR' THEN json_extract_string(body, '$.lastname') END AS lastname,
       CASE WHEN json_type(body, '$.city') = 'VARCHAR' THEN json_extract_string(body, '$.city') END AS city,
       CASE WHEN json_type(body, '$.state') = 'VARCHAR' THEN json_extract_string(body, '$.state') END AS state,
       CASE WHEN json_type(body, '$.country') = 'VARCHAR' THEN json_extract_string(body, '$.country') END AS country,
       CASE WHEN json_type(body, '$.sex') = 'VARCHAR' THEN json_extract_string(body, '$.sex') END AS sex,
       CASE WHEN json_type(body, '$.created_at') = 'VARCHAR' THEN json_extract_string(body, '$.created_at') END AS created_at,
       CASE WHEN json_type(body, '$.updated_at') = 'VARCHAR' THEN json_extract_string(body, '$.updated_at') END AS updated_at,
       CASE WHEN json_type(body, '$.premium') = 'BOOLEAN' THEN json_extract(body, '$.premium')::BOOLEAN END AS premium,
       CASE WHEN json_type(body, '$.weight') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.weight')::DOUBLE END AS weight
FROM p
