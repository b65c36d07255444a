-- Keys with at least two distinct text values (null counts as one), with row counts and load times.
SELECT key, count(DISTINCT coalesce(sha256(text), 'null')) AS n_texts, count(*) AS n_rows,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM keyed_texts GROUP BY key HAVING count(DISTINCT coalesce(sha256(text), 'null')) >= 2
