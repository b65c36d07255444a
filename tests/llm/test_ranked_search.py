"""Ranked search against a full scoring of all documents; the texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from nearbands.llm import ranked_search
from nearbands.llm.ranked_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, items, top):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in wanted.items():
        df = {t: sum(t in c for _, c in counts) for t in own}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in own}
        found = []
        for key, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score > 0:
                found.append((-score, key is None, key))
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(found)[:top], 1)]
    return Counter(rows)


def tables():
    rng = random.Random(8)
    words = [f"Word{i}" for i in range(60)] + ["über", "ÜBER", "x1", "日本"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, range(1, 65), k=n))
    docs = [(i, text(rng.randint(1, 40))) for i in range(400)]
    docs += [(1000 - i, docs[7][1]) for i in range(40)]  # many equal scores
    docs += [(2000, None), (2001, ""), (2002, "?! --"), docs[3], (None, docs[7][1])]
    items = [(i, text(rng.randint(1, 12))) for i in range(30)]
    return docs, [*items, (50, docs[7][1]), (51, None), (52, "unknown"), (53, "?"), items[2], (4, "word1 word2"), (None, "word3")]


@pytest.mark.parametrize("entries, block", [(2_000_000, 4 << 20), (300, 500)])
def test_equals_scoring_everything(spark, monkeypatch, entries, block):
    monkeypatch.setattr(ranked_search, "PART_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    docs, items = tables()
    found = best_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == scored(docs, items, 10)


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert best_documents(some.where("doc_id = 2"), items).count() == 0
    assert best_documents(some, items.where("item_id = 2")).count() == 0
