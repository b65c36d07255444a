"""The audit of indexed files against plain Python; requests and files are made up for the test."""

import json

from plain_signatures import at, string_hash

from nearbands.plans.audit import indexed_files

WRITES = [
    ("x/a", at(1), b"one two three four"), ("x/a", at(4), b"one two three five"), ("x/a", at(4), b"one two three five"),
    ("x/b", at(1), b"kept as it was"), ("x/c", at(1), b"word"), ("x/c", at(5), b"other"), ("x/d", at(1), b"soon gone"),
    ("x/d", at(6), None), ("x/e", at(1), b"one two"), ("x/e", at(5), b""), ("x/f", at(1), b"back again"), ("x/f", at(2), b"in between"),
    ("x/f", at(7), b"back again"), ("y/late", at(8), b"written last"), ("x/B", at(1), b"another name"),
]


def manifest(*entries):
    return json.dumps([{"key": k, "documentPath": p} for k, p in entries])


BUILDS = [
    (1, at(2), manifest(("A", "x/a"), ("B", "x/b"), ("C", "x/c"), ("a", "x/a"), ("F", "x/f"))),
    (2, at(3), manifest(("A", "x/a"), ("D", "x/d"), ("D", "x/d"), ("E", "x/e"))),
    (3, at(5), manifest(("A", "x/a"), ("B", "x/missing"))),
    (5, at(7), manifest(("all", "x/*"))), (4, at(7), manifest(("all", "x/*"), ("B", "x/b"))),
    (6, at(8), manifest(("none", "z/*"))), (7, at(9), "[{"), (1, at(2), manifest(("A", "x/a"), ("B", "x/b"), ("C", "x/c"), ("a", "x/a"), ("F", "x/f"))),
]


def shingles(content):
    words = content.decode().split(" ")
    return {string_hash(" ".join(words[i : i + 2])) for i in range(len(words) - 1)}


def expected():
    found, live = {}, None
    present = {}
    for path, _, content in sorted(WRITES, key=lambda w: w[1]):
        present[path] = content
    for build, received, body in sorted(BUILDS, key=lambda b: (b[1], b[0])):
        if body == "[{":
            continue
        files = {}
        for path, written, content in sorted(WRITES, key=lambda w: w[1]):
            if written <= received:
                files[path] = content
        hits = [
            (e["key"], p, [f for f in files if files[f] is not None and (f == p or p.endswith("*") and f.startswith(p[:-1]))])
            for e in json.loads(body) for p in [e["documentPath"]]
        ]
        if any(not own and "*" not in p for _, p, own in hits) or not any(own for *_, own in hits):
            continue
        live = build
        for key, _, own in hits:
            for path in own:
                found[key, path] = (build, files[path])
    rows = {}
    for (key, path), (build, read) in found.items():
        now = present[path]
        if now is None:
            state, alike = "deleted", None
        else:
            a, b = shingles(read), shingles(now)
            state, alike = "same" if read == now else "changed", len(a & b) / len(a | b) if a | b else 1.0
        rows[key, path] = (build, build == live, state, alike)
    return rows


def test_indexed_files(spark):
    found = indexed_files(
        spark.createDataFrame(BUILDS, "request_id long, received_at timestamp, body string"),
        spark.createDataFrame(WRITES, "path string, written_at timestamp, content binary"), lambda name, df: df.checkpoint(),
    ).collect()
    want = expected()
    assert len(found) == len(want) and {(r.key, r.path): tuple(r)[2:] for r in found} == want
    assert {state for _, _, state, _ in want.values()} == {"same", "changed", "deleted"}
    assert want["all", "x/a"][:2] == (5, True) and want["C", "x/c"] == (1, False, "changed", 1.0)
