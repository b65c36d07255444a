-- Document signatures: k=2 word shingles, Java string hash masked to 30 bits,
-- min of the 3 affine hashes of family fixed_3 with signed 32-bit wraparound.
WITH tok AS (
    SELECT doc_id, string_split(text, ' ') AS t FROM documents
),
sh AS (
    SELECT doc_id, unnest(list_transform(range(1, len(t)), lambda i: array_to_string(t[i:i + 1], ' '))) AS s
    FROM tok WHERE len(t) >= 2
),
hx AS (
    SELECT DISTINCT doc_id,
        list_reduce([0::BIGINT] || flatten(list_transform(list_filter(string_split(s, ''), lambda c: c <> ''),
            lambda c: CASE WHEN unicode(c) >= 65536 THEN [55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023)] ELSE [unicode(c)] END)),
            lambda h, u: (h * 31 + u) % 4294967296) & 2147483646 AS x
    FROM sh
),
p AS (SELECT fn_index, a, b FROM hash_params WHERE param_set = 'fixed_3'),
mins AS (
    SELECT doc_id, fn_index,
        min(CASE WHEN ((a * x + b) % 4294967296 + 4294967296) % 4294967296 >= 2147483648
                 THEN ((a * x + b) % 4294967296 + 4294967296) % 4294967296 - 4294967296
                 ELSE ((a * x + b) % 4294967296 + 4294967296) % 4294967296 END) AS v
    FROM hx CROSS JOIN p GROUP BY doc_id, fn_index
)
SELECT d.doc_id, list(coalesce(m.v, 2147483647) ORDER BY p.fn_index) AS min_hashes
FROM documents d CROSS JOIN p
LEFT JOIN mins m ON m.doc_id = d.doc_id AND m.fn_index = p.fn_index
GROUP BY d.doc_id
