SELECT doc_id, text_sha256, cluster_id, size
FROM (
    SELECT doc_id, sha256(text) AS text_sha256,
           min(doc_id) OVER (PARTITION BY text) AS cluster_id,
           count(*) OVER (PARTITION BY text) AS size
    FROM documents
    WHERE text IS NOT NULL
)
WHERE size > 1
