"""Statistics, licence phrases and line probabilities against plain definitions, on texts made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest

from nearbands.llm.license_scan import scan_licenses
from nearbands.llm.line_quality import N_OWN, SEQUENCE, chain_marginals, line_features, score_quality, spaced_sequences
from nearbands.llm.packing import group_count
from nearbands.llm.quality_rules import quality_rules

SPACE = " \t\n\v\f\r"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def texts():
    rng = random.Random(11)
    words = ["the", "MIT", "License", "license", "apache", "general", "public", "a#b", "50%", "é ß", "x", "名", "{b}", "<i>"]
    found = [None, "", " \n\v ", "mit-license\nMIT  License", "general public license " * 30, "line one\n\nline one\n \nline one"]
    for _ in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", " \n", "\r\n", "-"]) for _ in range(rng.randint(1, 80)))
        found.append(text + rng.choice(["", text, text[: len(text) // 2]]))
    return found


def split(text):
    for c in SPACE[1:]:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(texts())], "doc_id long, text string").repartition(3).cache()


def test_quality_statistics(docs):
    found = {r.doc_id: r for r in quality_rules(docs, docs.where("doc_id % 3 = 0")).collect()}
    assert len(found) == len(texts())
    for i, text in enumerate(texts()):
        words, lines = split(text or ""), (text or "").split("\n")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        want = (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(1 for k, line in enumerate(lines) if split(line) and line in lines[:k]), len(repeated),
        )
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_licence_phrases(docs):
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts()):
        plain = "".join(c if ord(c) > 127 or c.isalnum() else " " for c in text or "")
        words = ["".join(c.lower() if c < "\x80" else c for c in w) for w in plain.split(" ") if w]
        places = [
            (k, label) for phrase, label in PHRASES.items() for k in range(len(words))
            if words[k : k + phrase.count(" ") + 1] == phrase.split(" ")
        ]
        r, starts = found[i], [k for k, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_line_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(3, 5)), rng.normal(size=(2, 2))
    lengths = [5, 3, 1]
    mask = np.arange(5) < np.array(lengths)[:, None]
    likely, pairs = chain_marginals(scores, moves, mask)
    expected = np.zeros((2, 2))
    for i, n in enumerate(lengths):
        good, total, moved = np.zeros(n), 0.0, np.zeros((2, 2))
        for states in product((0, 1), repeat=n):
            steps = list(zip(states, states[1:]))
            weight = np.exp(sum(s * x for s, x in zip(states, scores[i])) + sum(moves[a, b] for a, b in steps))
            total += weight
            good += weight * np.array(states)
            for a, b in steps:
                moved[a, b] += weight
        assert np.allclose(likely[i, :n], good / total)
        expected += moved / total
    assert np.allclose(pairs, expected)


def test_a_long_text_gives_a_bounded_number_of_sequences():
    features = line_features("\n".join(f"line {i}" for i in range(100 * SEQUENCE + 3)))[0]
    chosen = spaced_sequences(features, 4)
    assert chosen.shape == (3 * SEQUENCE + 3, 3 * N_OWN)  # the last one is short
    assert (chosen[:SEQUENCE] == features[:SEQUENCE]).all() and (chosen[-3:] == features[-3:]).all()
    assert spaced_sequences(features[: 4 * SEQUENCE], 4).shape[0] == 4 * SEQUENCE
    assert spaced_sequences(features[:0], 4).shape[0] == 0


def test_scores_with_long_and_missing_texts(spark):
    good = "\n".join("A calm sentence about rivers and hills ends here." for _ in range(40))
    bad = "\n".join("## $$ BUY <<NOW>> || %% 100% && **" for _ in range(4000))
    rows = [(i, (good, bad)[i % 2]) for i in range(12)] + [(12, None), (13, ""), (None, good), (0, good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(8)] + [(12, 0), (None, 1), (3, None)], "doc_id long, quality int")
    found = score_quality(docs, labels, text_sequences=2).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id in (12, 13):
            assert r.score == 0
        else:
            assert (r.score > 0.7) == (r.doc_id is None or r.doc_id % 2 == 0)
    assert score_quality(docs.where("doc_id < 0"), labels).count() == 0


def test_packing_groups_follow_the_size_of_texts(spark):
    docs = spark.createDataFrame([(i, "ab " * 20_000) for i in range(10)] + [(10, None)], "doc_id long, text string")
    assert group_count(docs) == 1 and group_count(docs, 100_000) == (10 * 61_000 + 1000) // 100_000 + 1
    assert group_count(docs.where("doc_id < 0")) == 1
