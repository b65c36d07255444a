-- Every 3-word shingle of every document with its 0-based start position.
WITH tok AS (
    SELECT doc_id, string_split(text, ' ') AS t FROM documents
)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, array_to_string(t[i:i + 2], ' ') AS shingle
FROM tok, unnest(range(1, len(t) - 1)) AS r(i)
WHERE len(t) >= 3
