"""Periodic runs against brute force on small texts made up for the test."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from nearbands.llm.periodic_runs import find_runs, run_report
from nearbands.llm.words import word_lists


def smallest_period(words):
    return next(p for p in range(1, len(words) + 1) if all(a == b for a, b in zip(words, words[p:])))


def all_runs(words):
    n, runs = len(words), set()
    for start in range(n):
        for period in range(1, (n - start) // 4 + 1):
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            longer = start > 0 and words[start - 1] == words[start - 1 + period]
            if not longer and end - start >= max(6, 4 * period) and smallest_period(words[start:end]) == period:
                runs.add((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(4)
    made = [None, "", " \t ", "one", "a " * 5, "a " * 6, "a\n" * 3000, "x y " * 4 + "x", "é ü ß " * 9 + "end"]
    for _ in range(250):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 40))]
        unit = [rng.choice("ab") for _ in range(rng.randint(1, 9))]
        made.append("  ".join(words + unit * rng.randint(1, 7) + unit[: rng.randint(0, 4)] + words[:9]))
    # A period in which every short sequence of words occurs twice.
    x, y = "v w u t a".split(), "v w u t b".split()
    return [*made, " ".join((x + x + y + y) * 5)]


def test_runs_match_brute_force():
    for text in texts():
        words = (text or "").split()
        if len(words) < 1000:
            numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
            assert find_runs(np.array([numbers[w] for w in words], np.int64)) == all_runs(words), text


def test_report(spark):
    rows = [(i, t, "n", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[5], (None, "a " * 9, None, None)], "doc_id long, text string, runs string, n_words int")
    found = run_report(docs.repartition(3)).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        words = (texts()[row.doc_id] or "").split() if row.doc_id is not None else ["a"] * 9
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == (best or (None, None, None))
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_come_in_lists():
    text = b" ".join(b"%d" % i for i in range(5000)) + b" " * 90
    lists = list(word_lists(text, 100))
    assert len(lists) > 100 and [w for ws in lists for w in ws] == text.split()
