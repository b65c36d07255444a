-- Distinct keys of each accepted search body, whether they are stored and how often.
WITH req AS (
    SELECT request_id, any_value(received_at) AS received_at, any_value(body) AS body FROM search_requests GROUP BY request_id
),
arr AS (
    SELECT request_id, json_extract(body::JSON, '$[*]') AS elems
    FROM req WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY' AND rtrim(body) LIKE '%]'
),
accepted AS (
    SELECT request_id, elems FROM arr
    WHERE NOT coalesce(list_bool_or(list_transform(elems, lambda e: json_type(e) IN ('NULL', 'OBJECT', 'ARRAY'))), false)
),
keys AS (
    SELECT request_id,
        unnest(list_transform(elems, lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') ELSE e::VARCHAR END)) AS key,
        unnest(range(0, len(elems))) AS pos
    FROM accepted
),
req_keys AS (SELECT request_id, key, CAST(min(pos) AS INTEGER) AS first_pos FROM keys GROUP BY request_id, key),
counts AS (SELECT key, count(*) AS n FROM minhash_rows GROUP BY key)
SELECT k.request_id, k.key, c.n IS NOT NULL AS known, coalesce(c.n, 0) AS n_rows, k.first_pos
FROM req_keys k LEFT JOIN counts c ON c.key = k.key
