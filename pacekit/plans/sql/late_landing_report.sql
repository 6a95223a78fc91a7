-- Distinct responses that landed more than an hour after their fetch.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT response_id, account_id, endpoint, fetched_at, landed_at,
       floor(date_diff('microsecond', fetched_at, landed_at) / 1000000)::BIGINT AS delay_seconds
FROM r WHERE date_diff('microsecond', fetched_at, landed_at) > 3600000000
