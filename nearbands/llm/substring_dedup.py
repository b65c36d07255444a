"""Removal of passages that occur twice or more, by fixed-block anchors.

Every text is cut into non-overlapping blocks of words, and these reference
blocks are probed with every rolling window of the same width.  Any repeated
passage of ``window`` words holds one whole block, so a passage without a hit
block is unique.  Hits are then extended to both sides: the windows around a
hit block that occur again make up the maximal exact repeats, and their words
are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearbands.llm.consult import consult, dealt
from nearbands.llm.hashes import is_in, repeated_among, unique_marked, windows_hashed, word_hashes

#: Bytes of a probe that travel; a chance match only costs a look at its windows.
PROBE_BYTES = 5


def _packed(hashes: np.ndarray) -> bytes:
    """The high bytes of each hash, with its lowest bit."""
    short = (hashes >> np.uint64(64 - 8 * PROBE_BYTES)) & ~np.uint64(1) | hashes & np.uint64(1)
    return short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :PROBE_BYTES].tobytes()


def _unpacked(body: bytes) -> np.ndarray:
    wide = np.zeros((len(body) // PROBE_BYTES, 8), np.uint8)
    wide[:, :PROBE_BYTES] = np.frombuffer(body, np.uint8).reshape(-1, PROBE_BYTES)
    return wide.view("<u8").ravel()


class _Group:
    """The words of a group of texts: where windows and blocks start and what they hash to."""

    def __init__(self, texts: list[bytes], window: int):
        self.window, self.block = window, (window + 1) // 2
        self.hashes, self.first = word_hashes(texts)
        counts = np.diff(self.first)
        self.begin, self.end = np.repeat(self.first[:-1], counts), np.repeat(self.first[1:], counts)

    def starts(self, width: int) -> np.ndarray:
        """Places where ``width`` words follow in the same text."""
        return np.flatnonzero(np.arange(len(self.end)) + width <= self.end)

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the reference blocks and their hashes (lowest bit 0)."""
        starts = self.starts(self.block)
        starts = starts[(starts - self.begin[starts]) % self.block == 0]
        return starts, self.rolling(self.block)[starts] & ~np.uint64(1)

    def rolling(self, width: int) -> np.ndarray:
        return windows_hashed(self.hashes, width)

    def around(self, blocks: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold one of the blocks whole."""
        change = np.zeros(len(self.end) + 1, np.int64)
        np.add.at(change, np.maximum(blocks - (self.window - self.block), self.begin[blocks] if len(blocks) else 0), 1)
        np.add.at(change, blocks + 1, -1)
        near = np.cumsum(change[:-1]) > 0
        starts = self.starts(self.window)
        return starts[near[starts]]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a span of ``width`` from one of the starts."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, carry: list[str] = (), keep_layout: bool = False
) -> DataFrame:
    """Remove each word that lies in a passage of ``window`` words found twice or more.

    Words are runs of characters other than ASCII white space; passages stay
    within one document and are judged on the input, so every copy goes.
    Returns ``doc_id, text, n_words, n_removed`` for every row of ``docs``,
    where ``text`` has the words that stay, joined by one space; with
    ``keep_layout`` a text that loses nothing stays as it is.  A null or empty
    text has no words.  Repeated rows are copies of each other.
    """

    def ask(texts, n_buckets):
        group = _Group(texts, window)
        probes = unique_marked(group.rolling(group.block)[group.starts(group.block)])
        blocks = np.unique(group.blocks()[1])
        own = dict(dealt(blocks, n_buckets))
        for bucket, at in dealt(probes, n_buckets):
            yield bucket, (_packed(blocks[own[bucket]]) if bucket in own else b"", _packed(probes[at]))

    def answer(asked):
        repeated = repeated_among([_unpacked(probes) for _, probes in asked])
        return [np.packbits(is_in(_unpacked(blocks), repeated)) for blocks, _ in asked]

    def ask_more(texts, n_buckets, replies):
        group = _Group(texts, window)
        starts, hashes = group.blocks()
        blocks = np.unique(hashes)
        hit = np.zeros(len(blocks), bool)
        for bucket, at in dealt(blocks, n_buckets):
            hit[at] = np.unpackbits(replies[bucket], count=len(at))
        hit_starts = starts[is_in(hashes, blocks[hit])]
        windows = unique_marked(group.rolling(window)[group.around(hit_starts)])
        yield -1, np.packbits(hit)
        for bucket, at in dealt(windows, n_buckets):
            yield bucket, windows[at]

    def answer_more(asked):
        repeated = repeated_among(asked)
        return [np.packbits(is_in(x & ~np.uint64(1), repeated)) for x in asked]

    def conclude(texts, n_buckets, replies):
        group = _Group(texts, window)
        starts, hashes = group.blocks()
        blocks = np.unique(hashes)
        hit = np.unpackbits(replies[-1], count=len(blocks)).astype(bool)
        places = group.around(starts[is_in(hashes, blocks[hit])])
        rolled = group.rolling(window)[places]
        windows = unique_marked(rolled)
        again = np.zeros(len(windows), bool)
        for bucket, at in dealt(windows, n_buckets):
            again[at] = np.unpackbits(replies[bucket], count=len(at))
        repeated = windows[again] & ~np.uint64(1)
        gone = covered(places[is_in(rolled & ~np.uint64(1), repeated)], window, len(group.end))
        kept, removed = [], []
        for i, text in enumerate(texts):
            own = gone[group.first[i] : group.first[i + 1]]
            removed.append(int(own.sum()))
            if keep_layout and not removed[-1]:
                kept.append(text)
                continue
            words = text.split()
            kept.append(b" ".join(words if not removed[-1] else [words[k] for k in np.flatnonzero(~own)]))
        return {
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(np.diff(group.first), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        }

    return consult(
        docs, ask, answer, ask_more, answer_more, conclude, "text string, n_words long, n_removed long", carry
    )
