-- Band index of all keyed-text rows: per band the key of every (row, offset), sorted, repeats kept.
WITH src AS (SELECT row_number() OVER () AS id, key, text FROM keyed_texts),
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
    SELECT s.key, array_to_string(g.min_hashes[j:j + 2], '-') AS band
    FROM src s JOIN sig g ON g.id = s.id, unnest(range(1, 19)) AS r(j)
)
SELECT band, list(key ORDER BY key) AS keys, count(*) AS n_entries FROM b GROUP BY band
