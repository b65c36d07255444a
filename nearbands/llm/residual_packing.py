"""Packing of documents into windows in rounds: best fit within groups, then among what is left.

Every document that fits a window stays whole.  Groups of pieces are packed by
best fit decreasing.  Windows that are nearly full are finished; the others
enter the next round as single items.  There, groups are joined as in a tree,
so that windows of different groups meet, while a group never holds more than a
bounded number of items.  Only lengths take part: token ids stay where they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbands.llm.tables import written

WINDOW = 1024
#: Id that ends every document.
END_ID = 2
#: Pieces, later windows, that one task packs together, on average.
GROUP_ITEMS = 20_000
#: A window with at most this share free is finished.
NEARLY_FULL = 0.01
#: Words whose ids a task remembers, and the longest of them.
KNOWN_WORDS, KNOWN_CHARS = 1_000_000, 64
#: Characters of a long text that are encoded at a time.
PART_CHARS = 1 << 20

# White space as the tokenizer sees it; Python counts four control characters more.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORD = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")
_WORD_END = re.compile(f"(?<={_OTHER}){_SPACE}")
# A plain word: letters, then signs. The tokenizer parts the two and merges within each.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"( ?[{_LETTERS}]+)([!-&(-/:-@[-`{{-~]*)")


class Encoder:
    """Token ids by a byte-level BPE tokenizer, which never merges from a word into white space behind it."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: The symbols by which the model knows the UTF-8 bytes of a character.
        self.symbols = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in (32, *range(0xC0, 0x100))}
        self.known: dict[str, bytes] = {}

    def _new(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = b"".join([self.known.get(p) or self._new(p) for p in plain.groups()])
        elif plain:
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(word.translate(self.symbols))])
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= KNOWN_CHARS:
            self.known[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        parts, begin, known = [], 0, self.known
        while begin < len(text):
            cut = _WORD_END.search(text, begin + PART_CHARS) if len(text) - begin > PART_CHARS else None
            end = cut.start() if cut else len(text)
            parts.append(b"".join([known.get(w) or self._new(w) for w in _WORD.findall(text, begin, end)]))
            begin = end
        return b"".join(parts)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def whole_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Token ids of every document: ``doc_id, piece, start, length, ids``.

    Only documents longer than ``window`` are cut, into full windows behind a
    first piece that takes the rest.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, not data
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                row, piece, start, cut = [], [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = encoder.ids(text or "") + end
                    total = len(ids) // 4
                    edges = [0, *range((total - 1) % window + 1, total + 1, window)]
                    row += [i] * (len(edges) - 1)
                    piece += range(len(edges) - 1)
                    start += edges[:-1]
                    cut += [ids[4 * a : 4 * b] for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(c) // 4 for c in cut], pa.int64()), pa.array(cut, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def fit_best(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items from the largest to the smallest, each where it leaves least room.

    Returns for each item the first item of its window and its offset there.
    """
    first, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_with: list[list[int]] = [[] for _ in range(window)]  # windows by the room that they have
    rooms = 0  # bit r is set if a window has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        wide_enough = rooms >> size
        if wide_enough:
            room = size + (wide_enough & -wide_enough).bit_length() - 1
            at = open_with[room].pop()
            if not open_with[room]:
                rooms ^= 1 << room
        else:
            room, at = window, i
        first[i], offset[i] = at, window - room
        if room > size:
            open_with[room - size].append(at)
            rooms |= 1 << (room - size)
    return first, offset


def fit_windows(rows: DataFrame, window: int) -> DataFrame:
    """One round: join the windows of each ``node``; rows are ``unit, length, node, sequence_id, offset, unfilled``."""
    most_free = int(window * NEARLY_FULL)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        unit, length, before, offset = (table.column(c).to_numpy() for c in ("unit", "length", "sequence_id", "offset"))
        windows, item = np.unique(before, return_inverse=True)
        first, shift = fit_best(np.bincount(item, length).astype(np.int64), window)
        filled = np.bincount(first[item], length, len(windows))
        made = [unit, length, np.full(len(unit), key[0].as_py()), windows[first[item]], offset + shift[item],
                filled[first[item]] < window - most_free]
        return pa.table([pa.array(x) for x in made], table.schema.names)

    return rows.groupBy("node").applyInArrow(run, rows.schema)


def pack_units(units: DataFrame, window: int = WINDOW, group_items: int = GROUP_ITEMS) -> DataFrame:
    """Places of units: ``unit, sequence_id, offset`` for ``unit, length`` with unique numbers.

    A sequence has the number of one of its units.  The rounds end when all
    windows left are in one group, or when too few were joined for groups to meet.
    """

    def nodes(items: int) -> int:
        return 1 << max(0, (items - 1) // group_items).bit_length()

    n_nodes = nodes(units.count())
    rows = units.select(
        "unit", "length", F.pmod(F.xxhash64("unit"), F.lit(n_nodes)).alias("node"), F.col("unit").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), (F.col("length") < window).alias("unfilled"),
    )
    finished = [rows.where("not unfilled")]
    while True:
        packed = written(fit_windows(rows.where("unfilled"), window), "packed")
        fewer = nodes(packed.where("unfilled and unit = sequence_id").count())
        if fewer >= n_nodes:
            finished.append(packed)
            break
        finished.append(packed.where("not unfilled"))
        rows, n_nodes = packed.withColumn("node", F.col("node") % fewer), fewer
    return reduce(DataFrame.unionAll, finished).select("unit", "sequence_id", "offset")


def pack_whole_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Token ids of all documents in few sequences of at most ``window``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset`` and, on request, ``ids`` as little-endian unsigned 32-bit integers.
    The pieces of a sequence follow each other without a gap from offset 0.

    A document ends with ``END_ID``, so a null or empty text is one piece with
    that id alone.  Repeated rows and rows without ``doc_id`` are packed as often
    as they occur; other columns are ignored; an empty table gives no pieces.
    """
    made = whole_pieces(docs, tokenizer_file, window).withColumn("ids_crc32", F.crc32("ids"))
    made = made.withColumn("unit", F.monotonically_increasing_id())
    pieces = written(made if with_ids else made.drop("ids"), "pieces")
    return pieces.join(pack_units(pieces.select("unit", "length"), window), "unit").drop("unit")
