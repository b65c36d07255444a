"""Near duplicates by one-permutation MinHash with optimal densification.

One hash of each word shingle falls into one of 256 bins, which keep their
smallest value; an empty bin takes that of the first filled bin in an order of
its own.  Bands of eight bins are bucket keys.  In a bucket every text is
compared with one centre only, so candidates form a star and their number
follows the number of texts.  Buckets whose texts are not in one group after
that form more stars around centres drawn by a hash, in which only texts of
different groups are compared.  Stars settle most texts cheaply but leave pairs
out, so buckets that still hold several groups are searched exactly, by a join
on the rarest shingles of their texts.  Texts with equal shingle sets enter once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbands.llm.hashes import mixed, prefix_sums, windows_hashed, word_hashes
from nearbands.llm.tables import written
from nearbands.operators.pairs import connected_components

BINS, ROWS = 256, 8
#: Further stars of a bucket that holds several groups.  They only save work: what
#: they leave open is searched exactly.
MORE_STARS = 3
#: Counters that tell widespread shingles from rare ones.
CELLS = 1 << 16
#: For each bin, the order in which it looks for a filled one.
_ORDER = np.argsort(mixed(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_sets(texts: list[bytes], k: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``k``-word shingles.

    A text with fewer words has one shingle, all its words; without words it has none.
    """
    hashes, first = word_hashes([t.translate(_LOWER) for t in texts])
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(windows_hashed(hashes[a:b], min(k, b - a))) if b > a else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of every bin, densified; ``shingles`` is sorted and not empty."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    filled, at = np.unique(bins, return_index=True)
    least = np.zeros(BINS, np.uint64)
    least[filled] = shingles[at]
    has = np.zeros(BINS, bool)
    has[filled] = True
    empty = np.flatnonzero(~has)
    order = _ORDER[empty]
    least[empty] = least[order[np.arange(len(empty)), np.argmax(has[order], axis=1)]]
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    bands = least.reshape(-1, ROWS)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mixed(keys ^ bands[:, row])
    return keys.view(np.int64)


def _signed(rows: DataFrame, k: int) -> DataFrame:
    """``row, doc_id, n_shingles, set_a, set_b, bands``; the two hashes name the shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                sizes, a, b, bands = [], [], [], []
                for own in shingle_sets([t or b"" for t in part.column("text").to_pylist()], k):
                    sizes.append(len(own))
                    a.append(int(prefix_sums(own)[-1].view(np.int64)))
                    b.append(int(mixed(own).sum(dtype=np.uint64).view(np.int64)))
                    bands.append(band_keys(signature(own)) if len(own) else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()),
                     pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["row", "doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"row long, doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def _compared(pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """Add ``linked`` to ``centre, member``: whether the full shingle sets of both texts are alike enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                linked = []
                for a, b in zip(*(shingle_sets(part.column(c).to_pylist(), k) for c in ("centre_text", "member_text"))):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * both >= percent * (len(a) + len(b) - both))
                yield pa.RecordBatch.from_arrays(
                    [part.column("centre"), part.column("member"), pa.array(linked, pa.bool_())], ["centre", "member", "linked"]
                )

    return pairs.mapInArrow(run, "centre long, member long, linked boolean")


def _shingle_counts(texts: DataFrame, k: int) -> np.ndarray:
    """How many texts have a shingle in each of ``CELLS`` cells; the cells of widespread shingles stand out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                for own in shingle_sets(batch.slice(begin, 1000).column("text").to_pylist(), k):
                    counts += np.bincount((own % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    counts = np.zeros(CELLS, np.int64)
    for row in texts.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row.cell] = row.n
    return counts


def _rare_shingles(texts: DataFrame, counts: np.ndarray, k: int, percent: int) -> DataFrame:
    """``row, group, size, place, shingle``: of each text the shingles, rarest first, of which a similar text shares one.

    All texts order their shingles alike, by ``counts`` and then by hash.  Of two
    sets that are alike enough, the first common shingle has a place in both that
    leaves room for the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                sizes, lengths, rare = [], [], []
                for own in shingle_sets(part.column("text").to_pylist(), k):
                    order = np.lexsort((own, counts[(own % np.uint64(CELLS)).astype(np.int64)]))
                    rare.append(own[order[: len(own) * (100 - percent) // 100 + 1]].view(np.int64))
                    sizes.append(len(own))
                    lengths.append(len(rare[-1]))
                of = np.repeat(np.arange(len(part)), lengths)
                places = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(of)), part.column("group").take(pa.array(of)),
                     pa.array(np.array(sizes, np.int64)[of]), pa.array(places), pa.array(np.concatenate(rare))],
                    ["row", "group", "size", "place", "shingle"],
                )

    return texts.select("row", "group", "text").mapInArrow(
        run, "row long, group long, size long, place long, shingle long"
    )


def _possible_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Every pair ``centre < member`` of different groups that can be alike enough, from ``_rare_shingles``."""
    # Most shingles are in one group only.  Of the others, the group with most texts
    # is not joined with itself, so many near copies cost no more than their number.
    shared = rare.groupBy("shingle").agg(
        F.mode("group").alias("main"), F.min("group").alias("least"), F.max("group").alias("most")
    ).where("least != most").select("shingle", "main")
    places = written(
        rare.join(shared, "shingle").withColumn("main", F.col("group") == F.col("main")), "shared-shingles"
    )
    # In one text of a pair the first common shingle comes early enough for two texts of that kind.
    early = places.where((100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size"))
    sides = F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    one = early.select(
        "shingle", F.explode(sides).alias("main"), *(F.col(c).alias(f"other_{c}") for c in ("row", "group", "size", "place"))
    )
    room = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    return (
        places.join(one, ["shingle", "main"])
        .where((F.col("group") != F.col("other_group")) & ((100 + percent) * room >= percent * (F.col("size") + F.col("other_size"))))
        .select(F.least("row", "other_row").alias("centre"), F.greatest("row", "other_row").alias("member"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs``: ``component_id`` is the smallest ``doc_id`` that links lead to and
    ``kept`` marks it.  Texts without words are linked with nothing.  Every link
    is confirmed on the full shingle sets of both texts.  Repeated rows belong
    together, and rows that share a ``doc_id`` are told apart by their place,
    so ``docs`` has to come from stored tables.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text")
    )
    signed = written(_signed(rows, k), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("class"))
    keyed = signed.join(classes.select(F.col("class").alias("row")), "row").select(
        "row", "n_shingles", F.explode("bands").alias("key")
    )

    # The first star of a bucket of two or more: its centre is the smallest row.
    centres = keyed.groupBy("key").agg(
        F.min(F.struct("row", "n_shingles")).alias("centre"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").drop("n")
    buckets = written(keyed.join(centres, "key"), "buckets")
    texts = written(
        rows.join(buckets.select("row").distinct(), "row", "left_semi").select("row", "text"), "candidate-texts"
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("member", "member_text"), "member").join(texts.toDF("centre", "centre_text"), "centre")
        return written(_compared(both, k, percent).where("linked").drop("linked"), "links")

    def links(stars: DataFrame) -> DataFrame:
        """Confirmed links between the ``row`` and ``centre`` of stars."""
        # Sets whose sizes differ too much cannot be alike enough.
        small, large = F.least("n_shingles", "centre.n_shingles"), F.greatest("n_shingles", "centre.n_shingles")
        return confirmed(stars.where((F.col("row") != F.col("centre.row")) & (100 * small >= percent * large)).select(
            F.least("row", "centre.row").alias("centre"), F.greatest("row", "centre.row").alias("member")
        ).distinct())

    def in_groups(edges: DataFrame) -> DataFrame:
        """The texts of all buckets, with the group that ``edges`` put them in."""
        groups = connected_components(edges, "centre", "member").toDF("row", "group")
        return written(
            buckets.join(groups, "row", "left").withColumn("group", F.coalesce("group", "row")), "grouped-buckets"
        )

    first = links(buckets)
    grouped = in_groups(first).drop("centre")
    drawn = [
        F.min(F.struct(F.xxhash64("row", "key", F.lit(star)).alias("draw"), "row", "n_shingles", "group"))
        for star in range(MORE_STARS)
    ]
    divided = grouped.groupBy("key").agg(
        F.array(*drawn).alias("centres"), F.min("group").alias("least"), F.max("group").alias("most")
    ).where("least != most").select("key", "centres")
    stars = grouped.join(divided, "key").select("row", "n_shingles", "group", F.explode("centres").alias("centre"))
    edges = first.unionByName(links(stars.where("group != centre.group")))

    # Stars leave pairs out.  The first centre met all others of its bucket; where those
    # are still in several groups, every pair that can be alike enough is compared.
    others = in_groups(edges).where("row != centre.row")
    several = others.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    unsettled = others.join(several, "key", "left_semi").select("row", "group").distinct()
    rare = written(_rare_shingles(texts.join(unsettled, "row"), _shingle_counts(texts, k), k, percent), "rare-shingles")
    edges = edges.unionByName(confirmed(_possible_pairs(rare, percent)))

    of_class = signed.join(classes, same, "left").withColumn("class", F.coalesce("class", "row"))
    found = connected_components(edges, "centre", "member").toDF("class", "component")
    of_class = of_class.join(found, "class", "left").withColumn("class", F.coalesce("component", "class"))
    least = of_class.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return of_class.join(least, "class").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
