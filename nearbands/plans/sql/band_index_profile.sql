-- One-row summary of the band index over every signature row.
WITH b AS (
    SELECT key, array_to_string(min_hashes[j:j + 2], '-') AS band
    FROM minhash_rows, unnest(range(1, len(min_hashes) - 1)) AS r(j)
    WHERE len(min_hashes) >= 3
),
s AS (SELECT band, count(*) AS n FROM b GROUP BY band)
SELECT
    (SELECT count(*) FROM minhash_rows) AS n_rows,
    (SELECT count(DISTINCT key) FROM minhash_rows) AS n_keys,
    (SELECT coalesce(sum(n), 0) FROM s)::BIGINT AS n_entries,
    (SELECT count(*) FROM s) AS n_bands,
    (SELECT coalesce(max(n), 0) FROM s) AS max_entries,
    (SELECT count(*) FROM s WHERE n = 1) AS singleton_bands,
    (SELECT count(*) FROM minhash_rows WHERE list_bool_and(list_transform(min_hashes, lambda v: v = 2147483647))) AS max_value_rows
