-- MinHash (family alt_20) of each order's set of part keys taken as signed 32-bit integers.
WITH items AS (
    SELECT DISTINCT l_orderkey,
        CASE WHEN (l_partkey % 4294967296 + 4294967296) % 4294967296 >= 2147483648
             THEN (l_partkey % 4294967296 + 4294967296) % 4294967296 - 4294967296
             ELSE (l_partkey % 4294967296 + 4294967296) % 4294967296 END AS x
    FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
),
p AS (SELECT fn_index, a, b FROM hash_params WHERE param_set = 'alt_20'),
mins AS (
    SELECT l_orderkey, fn_index,
        min(CASE WHEN ((a * x + b) % 4294967296 + 4294967296) % 4294967296 >= 2147483648
                 THEN ((a * x + b) % 4294967296 + 4294967296) % 4294967296 - 4294967296
                 ELSE ((a * x + b) % 4294967296 + 4294967296) % 4294967296 END) AS v
    FROM items CROSS JOIN p GROUP BY l_orderkey, fn_index
),
orders_ AS (SELECT DISTINCT l_orderkey FROM lineitem WHERE l_orderkey IS NOT NULL)
SELECT o.l_orderkey, list(coalesce(m.v, 2147483647) ORDER BY p.fn_index) AS min_hashes
FROM orders_ o CROSS JOIN p
LEFT JOIN mins m ON m.l_orderkey = o.l_orderkey AND m.fn_index = p.fn_index
GROUP BY o.l_orderkey
