-- Hourly share of rate-limited answers over distinct responses.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT date_trunc('hour', fetched_at) AS hour, count(*) AS responses,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status = 429) / count(*) AS share
FROM r GROUP BY ALL
