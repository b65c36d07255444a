"""Packing in rounds: ids equal to the tokenizer's own, no gaps, few sequences. All texts are made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from nearbands.llm.residual_packing import Encoder, fit_best, pack_units, pack_whole_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_words_encode_like_whole_texts(tokenizer):
    encoder, rng = Encoder(tokenizer.to_str()), random.Random(2)
    signs = " \n\t\r 　\x1c\x85a'sé1!<|😀"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(3000)]
    for text in [*texts, "It's  a\n\n <|endoftext|> test ", " " * 70_000, "ab c" * 400_000]:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit():
    # 7 leaves three places, then 5 goes with nothing, 3 fits behind 7 exactly, 2 behind 5.
    first, offset = fit_best(np.array([5, 2, 7, 3]), 10)
    assert first.tolist() == [0, 0, 2, 2] and offset.tolist() == [0, 5, 0, 7]


def filled(rows, window):
    """Check that pieces lie without gaps in windows, and return the number of these."""
    by_sequence = {}
    for sequence, offset, length in rows:
        by_sequence.setdefault(sequence, []).append((offset, length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= window
    return len(by_sequence)


@pytest.mark.parametrize("sizes", ["mixed", "large", "full"])
def test_rounds_leave_few_sequences(spark, sizes):
    rng = random.Random(6)
    pick = {"mixed": lambda: rng.randint(1, 64), "large": lambda: 40, "full": lambda: 64}[sizes]
    lengths = [pick() for _ in range(3000)]
    units = spark.createDataFrame(list(enumerate(lengths)), "unit long, length long")
    rows = [(r.sequence_id, r.offset, lengths[r.unit]) for r in pack_units(units, 64, group_items=500).collect()]
    assert sorted(n for _, _, n in rows) == sorted(lengths)
    alone = len(set(fit_best(np.array(lengths), 64)[0].tolist()))  # all pieces in one group
    assert filled(rows, 64) <= 1.02 * alone


def test_every_id_lies_in_one_piece(spark, tokenizer):
    rng = random.Random(7)
    texts = [None, "", "one", *(" ".join(rng.choices(["tree", "Lärm", "x,", "\n"], k=rng.randint(1, 300))) for _ in range(60))]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)] + [(None, "no id", "n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unit string, length int").repartition(3)
    found = pack_whole_documents(docs, PATH, window=64).orderBy("start").collect()
    filled([(r.sequence_id, r.offset, r.length) for r in found], 64)
    for i, text, *_ in rows:
        own = [r for r in found if r.doc_id == i]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == ids
        assert [r.piece for r in own] == list(range(-(-len(ids) // 64))) and all(r.length == 64 for r in own[1:])
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]


def test_empty_table(spark):
    assert pack_whole_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
