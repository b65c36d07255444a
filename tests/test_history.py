"""Replayed searches against files that change between builds; all rows are made up for the test."""

import json

from plain_signatures import at, family, shared, signature

from nearbands.functions.hashing import HashFamily
from nearbands.plans.history import file_spans, replay_searches

WRITES = [
    ("x/a", at(1), b"one two three four"), ("x/b", at(1), b"one two three five"), ("x/c", at(1), b"nothing alike here"),
    ("x/a", at(5), b"nothing alike here"), ("x/a", at(5), b"nothing alike here"), ("x/b", at(6), None), ("x/e", at(4), b""),
]


def manifest(*entries):
    return json.dumps([{"key": k, "documentPath": p} for k, p in entries])


BUILDS = [
    (1, at(2), manifest(("A", "x/a"), ("B", "x/b"), ("C", "x/c"))),
    (2, at(3), manifest(("E", "x/e"))),  # not written yet
    (3, at(3), "[{"),
    (4, at(5), manifest(("A", "x/a"), ("B", "x/b"), ("C", "x/c"), ("C", "x/c"))),
    (5, at(7), manifest(("all", "x/*"), ("B", "x/b"))),  # deleted by now
    (6, at(7), manifest(("all", "x/*"), ("E", "x/e"))),
    (7, at(8), manifest(("none", "y/*"))),  # accepted, but without a file
]
SEARCHES = [
    (10, at(1), '["A"]'), (11, at(4), '["B", "A", "A", "Z"]'), (12, at(5), '["A", "C"]'), (13, at(9), '["all", "E"]'),
    (14, at(9), '["A"]'), (15, at(9), "[]"), (16, at(9), '["A"'), (11, at(4), '["B", "A", "A", "Z"]'),
]


def expected(pairs):
    """Builds and answers by going through the history one request after the other."""
    answers = {}
    for search, when, body in SEARCHES:
        live = None
        for build, received, text in BUILDS:
            files = {}
            for path, written, content in sorted(WRITES, key=lambda w: w[1]):
                if written <= received:
                    files[path] = content
            files = {p: c.decode() for p, c in files.items() if c is not None}
            if received > when or text == "[{":
                continue
            entries = [(e["key"], e["documentPath"]) for e in json.loads(text)]
            hits = [(k, [f for f in files if f == p or p.endswith("*") and f.startswith(p[:-1])], p) for k, p in entries]
            rows = [(k, signature(files[f], 2, pairs)) for k, found, _ in hits for f in found]
            if rows and all(found or "*" in p for _, found, p in hits):
                live = (build, rows)
        if live is None or body == '["A"':
            answers[search] = (live and live[0], None)
            continue
        found = []
        for key in sorted(set(json.loads(body)) & {k for k, _ in live[1]}):
            scores = {}
            for _, own in (r for r in live[1] if r[0] == key):
                for other, stored in live[1]:
                    if other != key:
                        scores[other] = scores.get(other, 0) + shared(own, stored)
            found.append((key, sorted([(d, s) for d, s in scores.items() if s], key=lambda x: (-x[1], x[0]))[:10]))
        answers[search] = (live[0], found)
    return answers


def test_searches_see_the_files_of_their_build(spark, data_dir):
    pairs = family(spark, data_dir, "served_10")
    requests = "request_id long, received_at timestamp, body string"
    found = replay_searches(
        spark.createDataFrame(BUILDS, requests), spark.createDataFrame(WRITES, "path string, written_at timestamp, content binary"),
        spark.createDataFrame(SEARCHES, requests), HashFamily(tuple(pairs)), lambda name, df: df.checkpoint(),
    ).collect()
    got = {r.request_id: (r.build_id, r.answers and [(a.key, [tuple(n) for n in a.neighbors]) for a in r.answers]
                          if r.answers else r.answers) for r in found}
    want = expected(pairs)
    assert len(found) == 7 and got == want
    assert want[11][0] == 1 and want[12][0] == 4 and want[13][0] == 6 and want[10] == (None, None)


def test_file_spans(spark):
    spans = file_spans(spark.createDataFrame(WRITES, "path string, written_at timestamp, content binary")).collect()
    days = {(r.path, r.written_at.day, r.until and r.until.day) for r in spans}
    assert days == {("x/a", 1, 5), ("x/a", 5, None), ("x/b", 1, 6), ("x/c", 1, None), ("x/e", 4, None)} and len(spans) == 5
