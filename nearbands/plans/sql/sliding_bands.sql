-- Every window of 3 consecutive signature values, joined by '-', with its 0-based offset.
SELECT key, CAST(j - 1 AS INTEGER) AS "offset", array_to_string(min_hashes[j:j + 2], '-') AS band
FROM minhash_rows, unnest(range(1, len(min_hashes) - 1)) AS r(j)
WHERE len(min_hashes) >= 3
