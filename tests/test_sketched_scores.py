"""Sketched scores keep their error bound, and give exact rankings where candidates are few."""

import random
from collections import Counter

import pytest

from nearbands.operators.index import postings
from nearbands.operators.search import query_profile, top_neighbors
from nearbands.operators.sketched_scores import sketched_scores

PAIRS = "qc string, dc struct<f1: bigint, f2: bigint, nb: bigint>, w bigint, c bigint"


def _pairs(seed, candidates, rows):
    """Few frequent candidates among many rare ones, with weights of one and more."""
    rng = random.Random(seed)
    return [
        (rng.choice("ab"), (int(candidates * rng.random() ** 4), -7, 1), rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, 5]))
        for _ in range(rows)
    ]


def _exact(pairs):
    scores = {"a": Counter(), "b": Counter()}
    for q, d, w, c in pairs:
        scores[q][d] += w * c
    return scores


@pytest.mark.parametrize("places", [64, 256])
def test_error_stays_within_the_share_that_the_sketch_promises(spark, places):
    pairs = _pairs(places, 5000, 30_000)
    rows = sketched_scores(spark.createDataFrame(pairs, PAIRS).repartition(6), ["qc"], tracked=places * 3 // 4).collect()
    found = {(r.qc, tuple(r.dc)): r.score for r in rows}
    assert len(found) == len(rows)
    missed = 0
    for q, scores in _exact(pairs).items():
        allowed = 2 * 3.5 / places * scores.total()
        for d, score in scores.items():
            assert abs(found.get((q, d), 0) - score) <= allowed
            missed += (q, d) not in found
    assert missed  # the sketch was too small for all candidates, so the bound was put to the test


def test_few_candidates_are_counted_exactly(spark):
    pairs = _pairs(3, 400, 5000)
    rows = sketched_scores(spark.createDataFrame(pairs, PAIRS), ["qc"]).collect()
    want = {(q, d): s for q, scores in _exact(pairs).items() for d, s in scores.items()}
    assert {(r.qc, tuple(r.dc)): r.score for r in rows} == want


def test_ranking_with_copies_and_repeated_rows_equals_the_exact_one(spark):
    rng = random.Random(5)
    rows = [(f"k{rng.randint(0, 40)}", [rng.randint(0, 2) for _ in range(6)]) for _ in range(80)]
    rows += [(f"copy{i}", rows[0][1]) for i in range(15)] + [("often", rows[1][1])] * 9 + [(None, rows[2][1]), ("none", None)]
    sigs = spark.createDataFrame(rows, "key string, min_hashes array<bigint>")
    asked, flat = query_profile(sigs, "key", "min_hashes", 3), postings(sigs, "key", "min_hashes", 3)
    exact = top_neighbors(asked, flat, 11, exclude_self=False).collect()
    sketched = top_neighbors(asked, flat, 11, exclude_self=False, scored=sketched_scores).collect()
    assert sorted(map(str, sketched)) == sorted(map(str, exact)) and exact


def test_empty_input(spark):
    assert sketched_scores(spark.createDataFrame([], PAIRS), ["qc"]).collect() == []
