"""Byte-level BPE against the library itself; the texts are made up for the test."""

import os

import pytest

from nearbands.llm.byte_bpe import _encoding, pieces, token_ids


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return _encoding(file.read())


@pytest.mark.parametrize("space", [" ", "\n", " \n\t", "\u3000 "])
@pytest.mark.parametrize("around", [("", ""), ("a", "b"), ("a\n", ""), ("", "\x1cé")])
def test_long_white_space(encoding, space, around):
    text = around[0] + space * 120_000 + around[1]
    assert token_ids(encoding, text) == encoding.encode_ordinary(text)
    longer = around[0] + space * 1_200_000 + around[1]  # the library's pattern fails at this length
    assert encoding.decode(token_ids(encoding, longer)) == longer


def test_pieces_have_the_ids_of_the_whole(encoding):
    text = "It's  one\n\n text, 12 345 x!\t end \n" * 40
    for size in range(1, 60):
        assert sum([token_ids(encoding, p) for p in pieces(text, size)], []) == encoding.encode_ordinary(text)
