-- Eligible accounts at 2026-01-01, token refresh need and incremental start epoch.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
last AS (SELECT account_id, max(fetched_at) AS last_success_at FROM r
         WHERE endpoint = 'activities' AND status = 200
           AND CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY'
           AND fetched_at < TIMESTAMP '2026-01-01 00:00:00'
         GROUP BY account_id),
e AS (SELECT * FROM accounts
      WHERE connected_at <= TIMESTAMP '2026-01-01 00:00:00'
        AND (deauthorized_at IS NULL OR deauthorized_at > TIMESTAMP '2026-01-01 00:00:00')
        AND (list_contains(list_transform(string_split(scopes, ','), lambda x: trim(x)), 'activity:read')
          OR list_contains(list_transform(string_split(scopes, ','), lambda x: trim(x)), 'activity:read_all')))
SELECT e.account_id, e.athlete_id,
       (token_expires_at IS NULL OR token_expires_at < epoch(TIMESTAMP '2026-01-01 00:00:00'))
         AS needs_token_refresh,
       floor(epoch_us(last_success_at) / 1000000)::BIGINT AS after_epoch
FROM e LEFT JOIN last USING (account_id)
