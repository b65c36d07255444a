"""Packing of token ids into windows of fixed size, best fit decreasing.

Documents longer than a window are first cut into full windows.  What remains
is placed from the longest piece to the shortest, each into the open window
that it fills most; a segment tree over the remaining capacities finds it.
Packing runs in groups of some thousand pieces, which already leaves little
padding, so no task needs to see all pieces.  Groups are sized by their text, so
a corpus of long books gets more of them.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
#: Id that ends every document.
END_ID = 1
#: Text whose pieces are packed together, and what a document counts besides its own bytes.
GROUP_BYTES, DOCUMENT_BYTES = 32 << 20, 1000
#: Words whose ids a task remembers.
KNOWN_WORDS = 1_000_000


class Capacities:
    """Open windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = defaultdict(list)

    def _add(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least capacity of at least ``length``; None if none has room."""
        node, count = length + self.leaves, self.count
        if not count[node]:
            # Up to the first subtree on the right that has windows, then down its left side.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """The window and the offset in it for each piece; every length is 1 to ``window``."""
    free, opened = Capacities(window), 0
    at, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room = free.take(lengths[i])
        if room is None:
            room, opened = (window, opened), opened + 1
        capacity, at[i] = room
        offset[i] = window - capacity
        if capacity > lengths[i]:
            free.put(capacity - lengths[i], at[i])
    return at, offset


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space and never merges across it.

    Words are therefore looked up one by one.  For a new word of plain letters
    and signs, which lower case alone normalises, only the BPE model is asked;
    any other new word goes through the whole tokenizer.
    """

    _PLAIN = re.compile(r"[!-~\u00C0-\u00FF]+")
    #: The tokenizer's division of a word, for lower-case plain words.
    _PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: The symbols that stand for the UTF-8 bytes of a letter beyond ASCII.
        self.symbols = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _new_word(self, word: bytes) -> bytes:
        text = word.decode()
        if not self._PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join([self.parts.get(p) or self._new_part(p) for p in self._PARTS.findall(text.lower())])

    def _new_part(self, part: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(part.translate(self.symbols))]
        self.parts[part] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def ids(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        known, words = self.words, text.split()
        if len(known) > KNOWN_WORDS or len(self.parts) > KNOWN_WORDS:
            known.clear()
            self.parts.clear()
        for word in words:
            if word not in known:
                known[word] = self._new_word(word)
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Cut the ids of every document into pieces of at most ``window``.

    Returns ``doc_id, start, length, doc_tokens, ids``, where ``ids`` are
    little-endian unsigned 32-bit integers.  A document ends with ``END_ID``,
    so a null or empty text is one piece with that id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, not data
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                row, start, total, cut = [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = encoder.ids(text or b"") + end
                    for a in range(0, len(ids), 4 * window):
                        row.append(i)
                        start.append(a // 4)
                        total.append(len(ids) // 4)
                        cut.append(ids[a : a + 4 * window])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                     pa.array([len(c) // 4 for c in cut], pa.int64()), pa.array(total, pa.int64()), pa.array(cut, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")


def group_count(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """Into how many groups the pieces of ``docs`` are dealt, by the size of their texts: few ids stand for less than a byte."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(DOCUMENT_BYTES).cast("long")
    return (docs.agg(F.sum(size)).first()[0] or 0) // group_bytes + 1


def pack(pieces: DataFrame, n_groups: int, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, start, length, ids_crc32``.

    Each of ``n_groups`` groups is packed on its own.  Pieces in one sequence follow
    each other without a gap from offset 0.  All columns of ``pieces`` stay.
    """
    spread = F.xxhash64("doc_id", "start", "length", "ids_crc32")
    grouped = pieces.withColumn("sequence_id", F.pmod(spread, F.lit(n_groups)))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        at, offset = best_fit_decreasing(table.column("length").to_pylist(), window)
        place = table.schema.get_field_index("sequence_id")
        ids = pa.array([key[0].as_py() << 32 | x for x in at], pa.int64())
        return table.set_column(place, "sequence_id", ids).append_column("offset", pa.array(offset, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in grouped.schema.fields)
    return grouped.groupBy("sequence_id").applyInArrow(run, f"{schema}, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Token ids of all documents in sequences of at most ``window``.

    One row per piece: ``doc_id, start, length, doc_tokens, ids_crc32,
    sequence_id, offset`` and, on request, ``ids``.  Repeated rows are packed
    as often as they occur; an empty table gives no pieces.
    """
    pieces = token_pieces(docs, tokenizer_file, window).withColumn("ids_crc32", F.crc32("ids"))
    return pack(pieces if with_ids else pieces.drop("ids"), group_count(docs), window)
