"""Search semantics against hand-made expectations and a brute-force scorer."""

import random

from nearbands.operators.index import cap_postings, posting_lists, postings
from nearbands.operators.search import (
    _classes,
    _contenders,
    _first_rows,
    collision_scores,
    neighbor_lists,
    query_profile,
    split_hot_bands,
    summed_scores,
    top_neighbors,
)

SEMANTICS = [
    ("a", [1, 2, 3, 4, 5]),
    ("b", [1, 2, 3, 4, 9]),
    ("c", [7, 8, 1, 2, 3]),
    ("d", [6, 6, 6, 6, 6]),
    ("e", [6, 6, 6, 0, -1]),
    ("f", [10, 11, 12, 13, 14]),
]


def _sigs(spark, rows):
    return spark.createDataFrame(rows, "key string, min_hashes array<bigint>")


def _bands(sig, m):
    return ["-".join(str(v) for v in sig[j:j + m]) for j in range(len(sig) - m + 1)]


def brute_scores(rows, m, exclude_self=True):
    """score(q, d) summed over every row of q and d, straight from the definition."""
    scores = {}
    for q, rq in rows:
        qset = set(_bands(rq, m))
        for d, sd in rows:
            if exclude_self and q == d:
                continue
            hits = sum(1 for b in _bands(sd, m) if b in qset)
            if hits:
                scores[(q, d)] = scores.get((q, d), 0) + hits
    return scores


def brute_top(rows, m, k, exclude_self=True):
    scores = brute_scores(rows, m, exclude_self)
    out = []
    for q in sorted({q for q, _ in rows}):
        cands = sorted(((d, s) for (qq, d), s in scores.items() if qq == q), key=lambda t: (-t[1], t[0]))
        out += [(q, d, s, i + 1) for i, (d, s) in enumerate(cands[:k])]
    return sorted(out)


def test_search_semantics(spark):
    sigs = _sigs(spark, SEMANTICS)
    flat = postings(sigs, "key", "min_hashes", 3)
    got = sorted(tuple(r) for r in top_neighbors(query_profile(sigs, "key", "min_hashes", 3), flat, 10).collect())
    assert got == [
        ("a", "b", 2, 1), ("a", "c", 1, 2), ("b", "a", 2, 1), ("b", "c", 1, 2),
        ("c", "a", 1, 1), ("c", "b", 1, 2), ("d", "e", 1, 1), ("e", "d", 3, 1),
    ]


def test_neighbor_lists_keep_empty_keys(spark):
    sigs = _sigs(spark, SEMANTICS)
    flat = postings(sigs, "key", "min_hashes", 3)
    ranked = top_neighbors(query_profile(sigs, "key", "min_hashes", 3), flat, 10)
    lists = {r.key: r.json for r in neighbor_lists(sigs.select("key").distinct(), ranked).collect()}
    assert lists["f"] == "[]"
    assert lists["e"] == '[{"docKey":"d","score":3}]'


def _random_rows(seed):
    rng = random.Random(seed)
    base = [[rng.randint(-3, 3) for _ in range(6)] for _ in range(6)]
    rows = []
    for i in range(40):
        sig = list(rng.choice(base))
        for j in range(6):
            if rng.random() < 0.3:
                sig[j] = rng.randint(-3, 3)
        key = f"k{rng.randint(0, 25)}"
        rows.append((key, sig))
    # Odd rows: exact repeats, copies under other keys, an all-maximum group, a short signature.
    rows += [rows[0], rows[1], ("copy", rows[2][1]), ("copy2", rows[2][1])]
    rows += [(f"empty{i}", [2147483647] * 6) for i in range(5)]
    rows += [("tiny", [1, 2])]
    return rows


def test_top_neighbors_matches_brute_force(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        sigs = _sigs(spark, rows)
        flat = postings(sigs, "key", "min_hashes", 3)
        qprof = query_profile(sigs, "key", "min_hashes", 3)
        want = brute_top(rows, 3, 4)
        assert sorted(tuple(r) for r in top_neighbors(qprof, flat, 4).collect()) == want
        with_self = brute_top(rows, 3, 5, exclude_self=False)
        got = top_neighbors(qprof, flat, 5, exclude_self=False)
        assert sorted(tuple(r) for r in got.collect()) == with_self


def test_top_neighbors_with_a_hot_band_of_different_profiles(spark):
    rows = [(f"k{i:03d}", [1, 2, 3, i, i % 7, i % 5]) for i in range(300)]
    sigs = _sigs(spark, rows)
    got = top_neighbors(query_profile(sigs, "key", "min_hashes", 3), postings(sigs, "key", "min_hashes", 3), 4)
    assert sorted(tuple(r) for r in got.collect()) == brute_top(rows, 3, 4)


def test_collision_scores_match_brute_force(spark):
    rows = _random_rows(7)
    sigs = _sigs(spark, rows)
    got = {(r.q, r.d): r.score for r in collision_scores(query_profile(sigs, "key", "min_hashes", 3),
                                                          postings(sigs, "key", "min_hashes", 3)).collect()}
    assert got == brute_scores(rows, 3)


def test_posting_lists_keep_repeats_and_cap(spark):
    rows = [("key1", [1, 2, 3]), ("key1", [1, 2, 3]), ("b", [1, 2, 3]), ("a", [5, 5, 5, 5])]
    sigs = _sigs(spark, rows)
    flat = postings(sigs, "key", "min_hashes", 3)
    lists = {r.band: (r.keys, r.n_entries) for r in posting_lists(flat).collect()}
    assert lists == {"1-2-3": (["b", "key1", "key1"], 3), "5-5-5": (["a", "a"], 2)}
    kept, dropped = cap_postings(flat, 2)
    assert {r.band for r in kept.collect()} == {"5-5-5"}
    assert [tuple(r) for r in dropped.collect()] == [("1-2-3", 3)]


def test_hot_bands_are_split_over_join_keys(spark):
    """One band shared by many different rows is dealt to several keys, and the ranking stays exact."""
    rng = random.Random(12)
    rows = [(f"k{i:03}", [7, 7, 7, *(rng.randint(0, 5) for _ in range(5))]) for i in range(150)]
    sigs = spark.createDataFrame(rows, "key string, min_hashes array<bigint>")
    flat, asked = postings(sigs, "key", "min_hashes", 3), query_profile(sigs, "key", "min_hashes", 3)
    repeated, dealt = split_hot_bands(asked, flat, "key", part_rows=20)
    hot = dealt.where("band = '7-7-7'").groupBy("part").count().collect()
    assert len(hot) == 8 and max(r["count"] for r in hot) < 45
    assert repeated.where("band = '7-7-7'").count() == 8 * 150
    split = top_neighbors(asked, flat, 10, part_rows=20, few_asked=False).collect()
    assert sorted(split) == sorted(top_neighbors(asked, flat, 10).collect())


def test_common_bands_of_near_copies_are_searched_exactly(spark):
    """Near copies of a few texts share most bands; with small limits every way of scoring takes part."""
    rng = random.Random(5)
    bases = [[rng.randint(0, 99) for _ in range(10)] for _ in range(2)]
    rows = []
    for i in range(220):
        sig = [v if rng.random() < 0.85 else rng.randint(100, 103) for v in rng.choice(bases)]
        rows += [(f"k{rng.randint(0, 180):03}", sig)] * rng.choice([1, 1, 1, 3])
    sigs = _sigs(spark, rows)
    flat, asked = postings(sigs, "key", "min_hashes", 3), query_profile(sigs, "key", "min_hashes", 3)
    for common_band, front_rows in ((5, 1), (20, 8)):
        got = top_neighbors(asked, flat, 4, common_band=common_band, front_rows=front_rows, part_rows=20)
        assert sorted(tuple(r) for r in got.collect()) == brute_top(rows, 3, 4)


def test_near_copies_are_not_all_paired(spark):
    """Only keys that share a rare band are paired; a band that all share adds no pairs."""
    rng = random.Random(6)
    base = list(range(10))
    rows = [(f"k{i:04}", [v if rng.random() < 0.9 else 1000 * i + v + 10 for v in base]) for i in range(600)]
    sigs = _sigs(spark, rows)
    flat, asked = postings(sigs, "key", "min_hashes", 3), query_profile(sigs, "key", "min_hashes", 3)
    seen = []

    def counted(pairs, by):
        seen.append(pairs.count())
        return summed_scores(pairs, by)

    got = top_neighbors(asked, flat, 4, few_asked=False, scored=counted)
    assert sorted(tuple(r) for r in got.collect()) == brute_top(rows, 3, 4)
    assert seen[0] < 20 * len(rows)


def test_near_copies_with_many_profiles_leave_few_to_compare(spark):
    rng = random.Random(5)
    base = list(range(100, 112))
    rows = []
    for i in range(400):
        changed = {rng.randrange(12): 1000 + i for _ in range(i % 4)}
        rows.append((f"k{i:03d}", [changed.get(j, v) for j, v in enumerate(base)]))
    rows += rows[::9]  # some keys are stored twice
    sigs = _sigs(spark, rows)
    flat = postings(sigs, "key", "min_hashes", 3)
    got = top_neighbors(query_profile(sigs, "key", "min_hashes", 3), flat, 4, common_band=20)
    assert sorted(tuple(r) for r in got.collect()) == brute_top(rows, 3, 4)

    common = flat.join(flat.groupBy("band").count().where("count > 20"), "band", "left_semi")
    members, bands = _classes(common.selectExpr("band", "key AS d", "n AS c"), [], "d", "c", "dc")
    first = _first_rows(members, ["dc"], ["d"], 5)
    left = _contenders(first, bands, 5, [])
    assert first.count() > 100
    assert left.count() < first.count() / 2
