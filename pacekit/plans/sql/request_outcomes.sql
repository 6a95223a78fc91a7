-- Attempts, final status, success and time to first success of every planned request.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
a AS (SELECT request_id, count(*) AS attempts,
             arg_max(status, attempt) AS final_status,
             bool_or(status = 200) AS succeeded,
             min(CASE WHEN status = 200 THEN fetched_at END) AS first_ok
      FROM r GROUP BY request_id)
SELECT q.request_id, coalesce(a.attempts, 0)::INTEGER AS attempts, a.final_status,
       coalesce(a.succeeded, false) AS succeeded,
       floor(date_diff('microsecond', q.planned_at, a.first_ok) / 1000)::BIGINT AS success_ms
FROM fetch_requests q LEFT JOIN a USING (request_id)
