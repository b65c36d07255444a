-- Top-10 neighbours (by band collisions, ties by key) of each requested key of each accepted request.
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
rows_ AS (SELECT row_number() OVER () AS rid, key, min_hashes FROM minhash_rows),
b AS (
    SELECT rid, key, array_to_string(min_hashes[j:j + 2], '-') AS band
    FROM rows_, unnest(range(1, len(min_hashes) - 1)) AS r(j) WHERE len(min_hashes) >= 3
),
wanted AS (SELECT DISTINCT key FROM req_keys),
qb AS (SELECT DISTINCT rid, key AS q, band FROM b WHERE key IN (SELECT key FROM wanted)),
sc AS (
    SELECT qb.q, s.key AS d, count(*) AS score
    FROM qb JOIN b AS s ON s.band = qb.band WHERE s.key <> qb.q GROUP BY qb.q, s.key
),
rk AS (SELECT q, d, score, row_number() OVER (PARTITION BY q ORDER BY score DESC, d) AS rank FROM sc)
SELECT k.request_id, k.key, rk.d AS neighbor, rk.score, CAST(rk.rank AS INTEGER) AS rank
FROM req_keys k JOIN rk ON rk.q = k.key WHERE rk.rank <= 10
