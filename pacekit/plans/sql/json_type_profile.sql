-- Records per top-level key and JSON value type, over objects of distinct pages.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
p AS (SELECT body FROM r WHERE endpoint = 'activities' AND status = 200
        AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'ARRAY', false)),
e AS (SELECT unnest(json_extract(body, '$[*]')) AS rec FROM p),
k AS (SELECT rec, unnest(json_keys(rec)) AS key_name FROM e WHERE json_type(rec) = 'OBJECT'),
t AS (SELECT key_name, json_type(rec, '$."' || key_name || '"') AS dt FROM k)
SELECT key_name,
       CASE WHEN dt IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer'
            WHEN dt = 'DOUBLE' THEN 'number' WHEN dt = 'VARCHAR' THEN 'string'
            WHEN dt = 'BOOLEAN' THEN 'boolean' WHEN dt = 'NULL' THEN 'null'
            ELSE lower(dt) END AS json_type,
       count(*) AS records
FROM t GROUP BY ALL
