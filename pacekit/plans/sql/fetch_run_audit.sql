-- Per run of the request log: requests, answers, failures, pages, records and profiles.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
runs AS (SELECT run_id, count(*) AS requests FROM fetch_requests GROUP BY run_id),
answered AS (SELECT run_id, count(*) AS answered FROM fetch_requests
             WHERE request_id IN (SELECT request_id FROM r) GROUP BY run_id),
resp AS (SELECT run_id, count(*) AS responses FROM r GROUP BY run_id),
failed AS (SELECT run_id, count(*) AS failed FROM {response_status_filter} GROUP BY run_id),
pages AS (SELECT response_id, run_id, json_array_length(body) AS n FROM r
          WHERE endpoint = 'activities' AND status = 200
            AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)),
pg AS (SELECT run_id, count(*) AS pages, sum(n) AS records FROM pages GROUP BY run_id),
valid AS (SELECT p.run_id, count(*) AS valid_records
          FROM {flatten_activities} f JOIN pages p USING (response_id) GROUP BY p.run_id),
prof AS (SELECT r.run_id, count(*) AS profiles
         FROM {flatten_athletes} a JOIN r USING (response_id) GROUP BY r.run_id)
SELECT runs.run_id, runs.requests,
       coalesce(answered, 0) AS answered, coalesce(responses, 0) AS responses,
       coalesce(failed, 0) AS failed, coalesce(pages, 0) AS pages,
       coalesce(records, 0)::BIGINT AS records, coalesce(valid_records, 0) AS valid_records,
       (coalesce(records, 0) - coalesce(valid_records, 0))::BIGINT AS invalid_records,
       coalesce(profiles, 0) AS profiles
FROM runs LEFT JOIN answered USING (run_id) LEFT JOIN resp USING (run_id)
LEFT JOIN failed USING (run_id) LEFT JOIN pg USING (run_id) LEFT JOIN valid USING (run_id)
LEFT JOIN prof USING (run_id)
