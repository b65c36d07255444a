-- Each document's ten nearest documents by shared bands (k=3, demo_20, m=3), keys as decimal strings.
WITH src AS (SELECT CAST(doc_id AS VARCHAR) AS id, text FROM documents),
tok AS (SELECT id, string_split(text, ' ') AS t FROM src),
sh AS (
    SELECT id, unnest(list_transform(range(1, len(t) - 1), lambda i: array_to_string(t[i:i + 2], ' '))) AS s
    FROM tok WHERE len(t) >= 3
),
hx AS (SELECT DISTINCT id, list_reduce([0::BIGINT] || flatten(list_transform(list_filter(string_split(s, ''), lambda c: c <> ''),
            lambda c: CASE WHEN unicode(c) >= 65536 THEN [55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023)] ELSE [unicode(c)] END)),
            lambda h, u: (h * 31 + u) % 4294967296) & 2147483646 AS x FROM sh),
p AS (SELECT fn_index, a, b FROM hash_params WHERE param_set = 'demo_20'),
mins AS (SELECT id, fn_index, min(CASE WHEN ((a * x + b) % 4294967296 + 4294967296) % 4294967296 >= 2147483648
                 THEN ((a * x + b) % 4294967296 + 4294967296) % 4294967296 - 4294967296
                 ELSE ((a * x + b) % 4294967296 + 4294967296) % 4294967296 END) AS v FROM hx CROSS JOIN p GROUP BY id, fn_index),
sig AS (
    SELECT d.id, list(coalesce(m.v, 2147483647) ORDER BY p.fn_index) AS min_hashes
    FROM (SELECT DISTINCT id FROM src) d CROSS JOIN p
    LEFT JOIN mins m ON m.id = d.id AND m.fn_index = p.fn_index
    GROUP BY d.id
),
b AS (
    SELECT id, array_to_string(min_hashes[j:j + 2], '-') AS band
    FROM sig, unnest(range(1, len(min_hashes) - 1)) AS r(j)
),
qb AS (SELECT DISTINCT id AS q, band FROM b),
sc AS (SELECT qb.q, s.id AS d, count(*) AS score FROM qb JOIN b AS s ON s.band = qb.band WHERE s.id <> qb.q GROUP BY qb.q, s.id),
rk AS (SELECT q, d, score, row_number() OVER (PARTITION BY q ORDER BY score DESC, d) AS rank FROM sc)
SELECT q AS key, d AS neighbor, score, CAST(rank AS INTEGER) AS rank FROM rk WHERE rank <= 10
