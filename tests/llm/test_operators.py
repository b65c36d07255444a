"""Every operator on small rows made up for the tests, against brute force or an exact round trip."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearbands.llm.byte_bpe import decode_ids, encode_texts, pieces
from nearbands.llm.exact_dedup import exact_duplicates
from nearbands.llm.license_scan import Automaton, scan_licenses
from nearbands.llm.line_quality import score_quality
from nearbands.llm.main_text import ElementModel, extract_main_text, labelled_pages, page_text
from nearbands.llm.near_dedup import near_duplicates
from nearbands.llm.packing import best_fit_decreasing, pack_documents
from nearbands.llm.quality_rules import log_ratios, quality_rules
from nearbands.llm.run_index import RunIndex
from nearbands.llm.substring_dedup import remove_repeated_passages
from nearbands.llm.suffix_dedup import remove_repeated_strings

COLUMNS = "doc_id long, text string, name string, row long, bucket string"


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(90)]
    texts = [None, "", " \n\t ", "one", "two words", "mit license", " ".join(base), "  ".join(base), "a" * 900, "x y " * 200]
    for k in range(12):
        near = list(base)
        near[7 * k % 90] = f"new{k}"
        texts.append(" ".join(near))
        texts.append(" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) + " " + " ".join(base[20:75]))
    return [*enumerate(texts), (6, texts[6]), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    # Names that the operators use inside stand for clashing columns of a caller.
    return spark.createDataFrame([(i, t, "n", 1, "b") for i, t in made_up_texts()], COLUMNS).repartition(3).cache()


def covered(units, width, counts):
    gone = [False] * len(units)
    for i in range(len(units) - width + 1):
        if counts[tuple(units[i : i + width])] > 1:
            gone[i : i + width] = [True] * width
    return gone


def test_repeated_passages_match_brute_force(docs):
    rows = [(i, (t or "").encode().split()) for i, t in made_up_texts()]
    counts = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = Counter()
    for i, words in rows:
        gone = covered(words, 35, counts)
        expected[i, b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone)] += 1
    found = remove_repeated_passages(docs).select("doc_id", "text", "n_words", "n_removed").collect()
    assert Counter(map(tuple, found)) == expected


def test_repeated_strings_match_brute_force(docs):
    rows = [(i, (t or "").encode()) for i, t in made_up_texts()]
    counts = Counter(tuple(t[i : i + 60]) for _, t in rows for i in range(len(t) - 59))
    expected = Counter()
    for i, text in rows:
        gone = covered(text, 60, counts)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        expected[i, bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), spans] += 1
    found = remove_repeated_strings(docs, width=60).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in found) == expected


def test_run_index_finds_the_longest_repeats():
    rng = random.Random(1)
    for _ in range(60):
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 20))) for _ in range(rng.randint(1, 4))]
        parts = Counter(t[i:j] for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1))
        index = RunIndex(texts)
        longest = index.longest_matches()
        for t, begin in zip(texts, index.begins):
            for i in range(len(t)):
                expected = max((j - i for j in range(i + 1, len(t) + 1) if parts[t[i:j]] > 1), default=0)
                assert longest[begin + i] == expected


def test_exact_duplicates(docs):
    groups = {}
    for i, t in made_up_texts():
        groups.setdefault(" ".join(("." + (t or "") + ".").split())[1:-1], []).append(i)
    # An edge run of white space counts as one space.
    found = exact_duplicates(docs, block_bytes=16).collect()
    assert len(found) == len(made_up_texts())
    for row in found:
        own = next(g for text, g in groups.items() if hashlib.sha256(text.encode()).hexdigest() == row.text_sha256)
        least = min((i for i in own if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (least, len(own), row.doc_id == least)


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near_duplicates(docs, k=3, percent=85).collect() if r.doc_id is not None}
    copies = [6, 7, *range(10, 34, 2)]
    assert {found[i].component_id for i in copies} == {6} and found[6].kept and not found[7].kept
    assert all(found[i].component_id == i and found[i].n_shingles == 0 for i in (0, 1, 2))


def test_near_duplicates_among_pages_of_one_template(spark):
    # Made-up pages: all share the 100 words of a template; only the last two have few other words.
    pages = 600
    sets = [
        {f"site0word{i}" for i in range(100)} | {f"page0x{p}word{i}" for i in range(8 if p >= pages - 2 else 20)}
        for p in range(pages)
    ]
    similar = [(a, b) for b in range(pages) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert similar == [(pages - 2, pages - 1)]
    rows = spark.createDataFrame([(i, " ".join(sorted(own))) for i, own in enumerate(sets)], "doc_id long, text string")
    found = near_duplicates(rows, k=1).where("doc_id != component_id").select("component_id", "doc_id").collect()
    assert list(map(tuple, found)) == similar


def test_quality_rules(docs):
    found = {r.doc_id: r for r in quality_rules(docs, docs.where("doc_id = 6")).collect()}
    assert found[9].base_failed and found[9].n_repeat_words == 400 and not found[9].kept
    assert found[6].n_repeat_words == 0 and found[6].n_words == 90 and found[6].kept
    assert found[0].n_words == 0 and found[0].base_failed


def test_every_trusted_text_counts(spark):
    texts = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id") % 7000).alias("text"))
    # When all texts are trusted, no n-gram is more or less common among them.
    assert max(map(abs, log_ratios(texts, texts))) < 1e-9


def test_template_with_optional_and_replaceable_words(docs):
    automaton = Automaton("under the [terms of the] <2> license")
    accepts = lambda text: automaton.accepts(text.encode().split(), 0)
    assert accepts("under the terms of the new mit license") and accepts("under the license")
    assert not accepts("under a license") and not accepts("under the a b c license")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (found[5].labels, found[5].n_base, found[5].first_word) == ("mit", 1, 0) and found[0].first_word is None


def test_best_fit_leaves_no_gaps():
    rng = random.Random(3)
    lengths = [rng.randint(1, 64) for _ in range(200)]
    at, offset = best_fit_decreasing(lengths, 64)
    for window in set(at):
        end = 0
        for start, length in sorted((o, n) for a, o, n in zip(at, offset, lengths) if a == window):
            assert start == end
            end += length
        assert end <= 64


def test_packing_keeps_every_id(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = {}
    for r in pack_documents(docs, path, window=64).where("doc_id != 6 and doc_id is not null").orderBy("start").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    for i, t in made_up_texts():
        if i not in (6, None):
            assert found[i] == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]


def test_bpe_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = decode_ids(encode_texts(docs, path), path).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in found) == Counter((i, t or "") for i, t in made_up_texts())
    assert "".join(pieces("ab  cd\n ef" * 50, 7)) == "ab  cd\n ef" * 50


def test_main_text(spark):
    model = ElementModel(labelled_pages())
    html = '<body><nav><a>x</a></nav><article><h1>T &amp; U</h1><p>Some  text<p>More text.</article><footer>f</footer></body>'
    assert page_text(html, model) == "T & U\nSome text\nMore text."
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [page_text(html, model), "", ""]


def test_line_quality_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scores = score_quality(docs, labels.where("doc_id % 4 != 2")).join(labels.where("doc_id % 4 = 2"), "doc_id").collect()
    good = np.array([r.score for r in scores if r.quality == 1])
    bad = np.array([r.score for r in scores if r.quality == 0])
    assert np.mean(good[:, None] > bad) > 0.9


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages, remove_repeated_strings, scan_licenses])
def test_empty_table(docs, operator):
    assert operator(docs.where("doc_id < 0")).count() == 0
