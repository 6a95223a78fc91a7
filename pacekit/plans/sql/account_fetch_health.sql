-- Per account of the request log: requests and how its distinct responses fared.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
q AS (SELECT account_id, count(*) AS requests FROM fetch_requests GROUP BY account_id),
a AS (SELECT account_id, count(*) AS responses,
             count(*) FILTER (WHERE status = 200) AS ok,
             count(*) FILTER (WHERE status = 429) AS rate_limited,
             count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
             count(*) FILTER (WHERE status = 401) AS auth_errors,
             count(*) FILTER (WHERE status IS NULL) AS transport_errors,
             max(fetched_at) FILTER (WHERE status = 200) AS last_success_at
      FROM r GROUP BY account_id)
SELECT q.account_id, q.requests,
       coalesce(responses, 0) AS responses, coalesce(ok, 0) AS ok,
       coalesce(rate_limited, 0) AS rate_limited, coalesce(server_errors, 0) AS server_errors,
       coalesce(auth_errors, 0) AS auth_errors, coalesce(transport_errors, 0) AS transport_errors,
       last_success_at
FROM q LEFT JOIN a USING (account_id)
