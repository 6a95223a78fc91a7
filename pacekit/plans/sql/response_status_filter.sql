-- Distinct unusable responses: transport failures, non-200 answers, malformed 200 bodies.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
k AS (SELECT *, CASE
        WHEN status IS NULL THEN 'transport'
        WHEN status <> 200 THEN 'http'
        WHEN endpoint = 'activities' AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false) THEN 'malformed'
        WHEN endpoint = 'athlete' AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN 'malformed'
      END AS error_kind FROM r)
SELECT response_id, request_id, run_id, account_id, endpoint, page, attempt, status, error_kind,
       CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
                 AND json_type(body, '$.message') = 'VARCHAR'
            THEN json_extract_string(body, '$.message') END AS message
FROM k WHERE error_kind IS NOT NULL
