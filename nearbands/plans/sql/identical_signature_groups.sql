-- Signatures stored under at least two distinct keys, with those keys and the row count.
SELECT min_hashes, list(DISTINCT key ORDER BY key) AS keys, count(*) AS n_rows
FROM minhash_rows GROUP BY min_hashes HAVING count(DISTINCT key) >= 2
