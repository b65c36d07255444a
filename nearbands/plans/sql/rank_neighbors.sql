-- Exact top-10 neighbours of every stored key by band collisions, ties by key, self excluded.
WITH rows_ AS (SELECT row_number() OVER () AS rid, key, min_hashes FROM minhash_rows),
b AS (
    SELECT rid, key, array_to_string(min_hashes[j:j + 2], '-') AS band
    FROM rows_, unnest(range(1, len(min_hashes) - 1)) AS r(j) WHERE len(min_hashes) >= 3
),
qb AS (SELECT DISTINCT rid, key AS q, band FROM b),
sc AS (
    SELECT qb.q, s.key AS d, count(*) AS score
    FROM qb JOIN b AS s ON s.band = qb.band WHERE s.key <> qb.q GROUP BY qb.q, s.key
),
rk AS (SELECT q, d, score, row_number() OVER (PARTITION BY q ORDER BY score DESC, d) AS rank FROM sc)
SELECT q AS key, d AS neighbor, score, CAST(rank AS INTEGER) AS rank FROM rk WHERE rank <= 10
