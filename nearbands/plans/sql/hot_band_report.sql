-- The 100 bands with the most (row, offset) entries, ties by band.
WITH b AS (
    SELECT key, array_to_string(min_hashes[j:j + 2], '-') AS band
    FROM minhash_rows, unnest(range(1, len(min_hashes) - 1)) AS r(j)
    WHERE len(min_hashes) >= 3
),
s AS (SELECT band, count(*) AS n_entries, count(DISTINCT key) AS n_keys FROM b GROUP BY band)
SELECT CAST(row_number() OVER (ORDER BY n_entries DESC, band) AS INTEGER) AS rank, band, n_entries, n_keys
FROM s ORDER BY n_entries DESC, band LIMIT 100
