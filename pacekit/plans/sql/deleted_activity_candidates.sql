-- Stored activities missing from a later complete full-history fetch of their account.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
pages AS (SELECT response_id, run_id, account_id, page, fetched_at, body FROM r
          WHERE endpoint = 'activities' AND status = 200
            AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)),
acts AS (SELECT * FROM fetch_requests WHERE endpoint = 'activities'),
plan AS (SELECT run_id, account_id, max(page) AS last_page,
                count(after_epoch) AS incremental FROM acts GROUP BY ALL),
last_size AS (SELECT a.run_id, a.account_id, min(a.per_page) AS per_page
              FROM acts a JOIN plan p USING (run_id, account_id)
              WHERE a.page = p.last_page GROUP BY ALL),
got AS (SELECT p.run_id, p.account_id, p.last_page,
               count(DISTINCT g.page) AS pages_seen,
               min(CASE WHEN g.page = p.last_page THEN json_array_length(g.body) END) AS last_records,
               min(g.fetched_at) AS first_fetched_at
        FROM pages g JOIN plan p USING (run_id, account_id)
        WHERE g.page BETWEEN 1 AND p.last_page GROUP BY ALL),
complete AS (SELECT g.run_id, g.account_id, g.first_fetched_at
             FROM got g JOIN plan p USING (run_id, account_id)
             JOIN last_size s USING (run_id, account_id)
             WHERE p.incremental = 0 AND g.pages_seen = g.last_page
               AND g.last_records < s.per_page),
returned AS (SELECT DISTINCT run_id, account_id,
                    json_extract(e, '$.id')::BIGINT AS activity_id
             FROM (SELECT run_id, account_id, unnest(json_extract(body, '$[*]')) AS e FROM pages)
             WHERE json_type(e, '$.id') IN ('UBIGINT', 'BIGINT')),
rows AS (SELECT DISTINCT activity_id, athlete_id, loaded_at
         FROM (SELECT DISTINCT * FROM activity_store))
SELECT s.activity_id, s.athlete_id, min(c.run_id) AS evidence_run_id
FROM rows s
JOIN accounts a ON a.athlete_id = s.athlete_id
JOIN complete c ON c.account_id = a.account_id
WHERE c.first_fetched_at > s.loaded_at
  AND NOT EXISTS (SELECT 1 FROM returned t WHERE t.run_id = c.run_id
                    AND t.account_id = c.account_id AND t.activity_id = s.activity_id)
GROUP BY s.activity_id, s.athlete_id
