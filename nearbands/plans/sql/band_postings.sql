-- Inverted index: per band, the key of every (row, offset) holding it, sorted, repeats kept.
WITH b AS (
    SELECT key, array_to_string(min_hashes[j:j + 2], '-') AS band
    FROM minhash_rows, unnest(range(1, len(min_hashes) - 1)) AS r(j)
    WHERE len(min_hashes) >= 3
)
SELECT band, list(key ORDER BY key) AS keys, count(*) AS n_entries FROM b GROUP BY band
