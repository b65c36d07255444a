"""Byte-level BPE: texts to token ids and back, by a rank file of the tiktoken library."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How a text is divided before merging; merges never cross a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16
# A match of the pattern never goes on from a character that is not white space
# into a space or line feed, and none looks behind itself: any such place is a safe cut.
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")
# White space that the pattern would search for too long. It is one match, but for its last
# character, which goes with what follows.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of ``text`` whose token ids, one after the other, are those of the whole."""
    begin = 0
    while len(text) - begin > size:
        cut = _SAFE_CUT.search(text, begin + size)
        if cut is None:
            break
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:] if begin else text


def token_ids(encoding, text: str) -> list[int]:
    """Ids of a text as the library gives them, also for very long white space, at which its pattern fails."""
    ids, begin = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[begin : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])  # merges only, without the pattern
        begin = end
    return ids + encoding.encode_ordinary(text[begin:])


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def _mapped(df: DataFrame, ranks_file: str, column: str, made: str, convert, keep: bool) -> DataFrame:
    """Add the binary column ``made`` to ``doc_id`` and, if it is to be kept, ``column``."""
    with open(ranks_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, not data
    kept = ["doc_id", column] if keep else ["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                values = pa.array([convert(encoding, x) for x in part.column(column).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), values], [*kept, made])

    schema = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in kept)
    return df.select("doc_id", column).mapInArrow(run, f"{schema}, {made} binary")


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids``, one row per row of ``docs``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Strings that look
    like special tokens are ordinary text.  A null or empty text has no ids;
    repeated rows are encoded alike, and an empty table gives no rows.
    """

    def encoded(encoding, text: str | None) -> bytes:
        return b"".join(np.array(token_ids(encoding, p), "<u4").tobytes() for p in pieces(text or ""))

    return _mapped(docs, ranks_file, "text", "ids", encoded, keep=False)


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes behind ``ids``, to ``doc_id, ids``.

    Bytes rather than a string, since a cut list of ids may end within a
    character.  Null counts as no ids.
    """

    def decoded(encoding, ids: bytes | None) -> bytes:
        return encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())

    return _mapped(encoded, ranks_file, "ids", "decoded", decoded, keep=True)
