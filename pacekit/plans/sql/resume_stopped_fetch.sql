-- Unsettled requests (no 200 or 401 answer, fewer than 3 attempts) and missing profile requests.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
a AS (SELECT request_id, count(*) AS attempts, bool_or(status IN (200, 401)) AS final,
             arg_max(status, attempt) AS last_status
      FROM r GROUP BY request_id),
open AS (SELECT q.request_id, q.run_id, q.account_id, q.endpoint, q.page,
                coalesce(a.attempts, 0)::INTEGER AS attempts, a.last_status
         FROM fetch_requests q LEFT JOIN a USING (request_id)
         WHERE NOT coalesce(a.final, false) AND coalesce(a.attempts, 0) < 3),
pairs AS (SELECT run_id, account_id FROM fetch_requests GROUP BY ALL
          HAVING bool_or(endpoint = 'activities') AND NOT bool_or(endpoint = 'athlete'))
SELECT * FROM open
UNION ALL
SELECT NULL::BIGINT, run_id, account_id, 'athlete', NULL::INTEGER, 0, NULL::INTEGER FROM pairs
