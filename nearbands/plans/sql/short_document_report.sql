-- Keys with rows that have no 3-word shingle (null text or fewer than 3 space-separated tokens).
SELECT key, count(*) FILTER (WHERE text IS NULL OR len(string_split(text, ' ')) < 3) AS n_short, count(*) AS n_rows
FROM keyed_texts GROUP BY key
HAVING count(*) FILTER (WHERE text IS NULL OR len(string_split(text, ' ')) < 3) >= 1
