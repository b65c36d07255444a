-- Distinct 30-bit shingle hashes (Java String.hashCode & 2147483646) of each document's 3-word shingles.
WITH tok AS (
    SELECT doc_id, string_split(text, ' ') AS t FROM documents
),
sh AS (
    SELECT doc_id, unnest(list_transform(range(1, len(t) - 1), lambda i: array_to_string(t[i:i + 2], ' '))) AS s
    FROM tok WHERE len(t) >= 3
)
SELECT DISTINCT doc_id,
    list_reduce([0::BIGINT] || flatten(list_transform(list_filter(string_split(s, ''), lambda c: c <> ''),
        lambda c: CASE WHEN unicode(c) >= 65536 THEN [55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023)] ELSE [unicode(c)] END)),
        lambda h, u: (h * 31 + u) % 4294967296) & 2147483646 AS shingle_hash
FROM sh
