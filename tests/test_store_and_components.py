"""Versioned store behaviour and connected components against union-find."""

import random

from nearbands.operators.pairs import connected_components
from nearbands.plans.store import IndexStore


def test_unfinished_versions_are_not_read(spark, scratch_dir):
    store = IndexStore(spark, f"{scratch_dir}/idx")
    assert store.latest() is None
    df = spark.createDataFrame([("k", [1, 2, 3])], "key string, min_hashes array<bigint>")
    flat = spark.createDataFrame([("1-2-3", "k", 1)], "band string, key string, n bigint")
    first = store.write_index(df, flat, {"m": 3})
    # A build that stopped before writing its parameters.
    half = store.begin()
    store.write_table(half, "signatures", df)
    latest = store.latest()
    assert latest.path == first.path and latest.params["m"] == 3
    second = store.write_index(df, flat, {"m": 4})
    assert store.latest().path == second.path
    assert store.table("signatures").count() == 1


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(50)]
    edges += [(100 + i, 101 + i) for i in range(12)]  # a long chain
    edges += [(200, 200)]  # a loop alone is not an edge
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {n: c for n, c in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


def test_build_and_search_api(spark, scratch_dir):
    from nearbands.functions import HashFamily
    from nearbands.plans.api import build_index, neighbors_of

    fam = HashFamily(((2071955389, 2001064405), (1676222421, 533677769), (689677823, 144697795),
                      (12345, 678), (99991, 7), (31337, 4242)))
    # Documents made up for the test: two near copies, one exact copy under another key, one unrelated.
    docs = spark.createDataFrame(
        [("a", "the quick brown fox jumps over the lazy dog"),
         ("b", "the quick brown fox jumps over the lazy cat"),
         ("c", "the quick brown fox jumps over the lazy dog"),
         ("d", "completely different words live here today")],
        "key string, text string",
    )
    store = IndexStore(spark, f"{scratch_dir}/api")
    build_index(store, docs, fam, k=2, m=3)
    got = {(r.key, r.neighbor): r.score for r in neighbors_of(spark, store, ["a", "zz"]).collect()}
    assert got[("a", "c")] == 4
    assert all(key == "a" for key, _ in got)
    nested = {r.key: r.json for r in neighbors_of(spark, store, ["d"], nested=True).collect()}
    assert list(nested) == ["d"]
