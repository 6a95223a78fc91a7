-- Distinct responses whose request exists and agrees on run, account, endpoint and page.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT r.* FROM r JOIN fetch_requests q
  ON r.request_id = q.request_id AND r.run_id = q.run_id AND r.account_id = q.account_id
 AND r.endpoint = q.endpoint AND r.page IS NOT DISTINCT FROM q.page
