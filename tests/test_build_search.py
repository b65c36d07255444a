"""Searches in builds that share patterns; all rows are made up for the test."""

from plain_signatures import at, shared

from nearbands.operators.build_search import neighbors_in_builds, totals_at

FILES = {f"x/{i}": [i % 3, 1, 2, i % 2, 5, 1, 2] for i in range(12)} | {"y/0": [0, 1, 2, 0, 5, 1, 2]}
PATTERNS = {"x/*": [p for p in FILES if p[0] == "x"], "?/0": ["x/0", "y/0"]}
BUILD = [("all", "x/*"), ("zero", "?/0"), ("zero", "?/0"), ("one", "x/1"), ("both", "x/2"), ("both", "x/*")]


def spans(number, path):
    """Every file exists up to day 5, and those of even length of name or number also from day 8."""
    return [(1, 5)] + ([(8, None)] if number % 2 == 0 else [])


def test_shared_patterns_are_scored_once(spark):
    matches = [(p, f) for p, found in PATTERNS.items() for f in found] + [(f, f) for f in FILES]
    versions = [(f, at(a), b and at(b), sig) for i, (f, sig) in enumerate(FILES.items()) for a, b in spans(i, f)]
    builds = {number: 2 if number % 2 else 9 for number in range(40)}
    entries = [(b, at(day), k, p) for b, day in builds.items() for k, p in BUILD if (k, day) != ("one", 9)]
    sizes = {}

    def write(name, df):
        stored = df.checkpoint()
        sizes[name] = stored.count()
        return stored

    found = neighbors_in_builds(
        spark.createDataFrame(entries, "build_id long, at timestamp, key string, document_path string"),
        spark.createDataFrame([(b, k) for b in builds for k in ("all", "zero", "both")], "build_id long, key string"),
        spark.createDataFrame(matches, "document_path string, path string"),
        spark.createDataFrame(versions, "path string, written_at timestamp, until timestamp, min_hashes array<long>"), 10, 3, 7, write,
    ).collect()
    got = {(r.build_id, r.q, r.d): r.score for r in found}

    want = {}
    for build, day in builds.items():
        there = {f for i, f in enumerate(FILES) for a, b in spans(i, f) if a <= day and (b is None or day < b)}
        rows = [(k, FILES[f]) for b, _, k, p in entries if b == build for f in PATTERNS.get(p, [p]) if f in there]
        for q, own in rows:
            for d, stored in rows:
                if q != d and q != "one" and shared(own, stored):
                    want[build, q, d] = want.get((build, q, d), 0) + shared(own, stored)
    assert got == want and len(found) == len(want)
    # Listing the files of each build would take some 1,000 rows.
    assert max(sizes.values()) <= 40 * 12


def test_totals_at(spark):
    changes = spark.createDataFrame([("a", at(1), 2), ("a", at(3), -1), ("b", at(2), 5)], "k string, at timestamp, n long")
    asked = spark.createDataFrame([("a", at(1)), ("a", at(2)), ("a", at(3)), ("b", at(1)), ("c", at(9))], "k string, at timestamp")
    got = sorted((r.k, r.at.day, r.n) for r in totals_at(asked, changes, ["k"], ["n"]).collect())
    assert got == [("a", 1, 2), ("a", 2, 2), ("a", 3, 1), ("b", 1, 0), ("c", 9, 0)]
