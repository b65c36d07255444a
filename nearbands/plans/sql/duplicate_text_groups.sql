-- Texts held by at least two distinct keys, grouped by the SHA-256 of the text.
SELECT sha256(text) AS content_key, count(*) AS n_rows, count(DISTINCT key) AS n_keys
FROM keyed_texts WHERE text IS NOT NULL GROUP BY sha256(text) HAVING count(DISTINCT key) >= 2
