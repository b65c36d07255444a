"""The best documents for each of a set of queries, by words, without scoring every document.

A task indexes its documents in parts that fit in memory.  For every query word
a part has an impact list: its documents by falling contribution to a score.
The search follows the Best Position Algorithm: it reads the lists from the top,
looks a document it meets up in all other lists at once, and notes for every
list up to where each place has been seen, whether by reading or by look-up.  A
document not met yet lies behind these places in every list, which bounds its
score.  The search of a part ends when that bound is below the last of the best
documents, strictly, since among equal scores the smaller id wins.

Statistics cover all documents and need one pass of their own.  Queries are
taken in blocks of bounded size, which every task holds.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearbands.llm.words import word_lists

TOP = 10
#: Query text in one block, on average.
BLOCK_BYTES = 4 << 20
#: Entries of the impact lists that a task holds at a time.
PART_ENTRIES = 2_000_000
#: Places read from each list in the first round; every further round reads twice as many.
FIRST_PLACES = 16

# Terms consist of digits, letters and everything beyond ASCII; all else becomes a space.
_AS_WORDS = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


def term_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, with A-Z in lower case."""
    return word_lists((text or b"").translate(_AS_WORDS))


def term_statistics(docs: DataFrame, number: dict[bytes, int]) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and in how many documents each numbered term occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, holds, n_docs, n_terms = shared.value.get, Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                found, n = set(), 0
                for terms in term_lists(text.as_py()):
                    n += len(terms)
                    found.update(map(get, terms))
                holds.update(found)
                n_docs += n > 0
                n_terms += n
        holds.pop(None, None)
        holds.update({-1: n_docs, -2: n_terms})
        yield pa.RecordBatch.from_arrays([pa.array(holds.keys(), pa.int64()), pa.array(holds.values(), pa.int64())], ["term", "n"])

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "term long, n long")
    # One row for each term of the block, however many documents there are.
    counts = {r.term: r.n for r in rows.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return counts.pop(-1, 0), counts.pop(-2, 0), counts


class ImpactLists:
    """Impact lists of some documents, numbered from 0, for the terms that occur in them."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int):
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.terms, begins = np.unique(term[order], return_index=True)
        self.begins = np.append(begins, len(order))
        keys = term[order] * n_docs + self.doc
        self.place = np.argsort(keys)
        self.keys = keys[self.place]
        self.seen = np.zeros(len(order), bool)

    def best(self, terms: np.ndarray, weights: np.ndarray, rank: np.ndarray, floor: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``top`` documents with the highest scores, with these; of equal ones those first in ``rank``.

        Documents that score below ``floor`` may be left out.
        """
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        at, terms, weights = at[known], terms[known], weights[known]
        unseen, end = self.begins[at], self.begins[at + 1]  # the first place not seen in every list, and the list's end
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        met, places = [], FIRST_PLACES
        while True:
            open_lists = unseen < end
            bound = int((weights[open_lists] * self.impact[unseen[open_lists]]).sum())
            if len(scores) == top:
                floor = max(floor, int(scores[-1]))
            if bound == 0 or bound < floor:
                break
            ahead = unseen[:, None] + np.arange(places)
            ahead = ahead[ahead < end[:, None]]
            new = np.unique(self.doc[ahead[~self.seen[ahead]]])
            wanted = terms[:, None] * self.n_docs + new
            found = np.searchsorted(self.keys, wanted)
            hit = found < len(self.keys)
            hit[hit] = self.keys[found[hit]] == wanted[hit]
            place = np.where(hit, self.place[np.where(hit, found, 0)], 0)
            score = (np.where(hit, self.impact[place], 0) * weights[:, None]).sum(axis=0)
            met.append(place[hit])
            self.seen[met[-1]] = True
            for i in np.flatnonzero(unseen < end):
                ahead = self.seen[unseen[i] : end[i]]
                step = int(ahead.argmin())
                unseen[i] = end[i] if ahead[step] else unseen[i] + step
            docs, scores = np.append(docs, new), np.append(scores, score)
            order = np.lexsort((rank[docs], -scores))[:top]
            docs, scores = docs[order], scores[order]
            places *= 2
        for entries in met:
            self.seen[entries] = False
        return docs[scores > 0], scores[scores > 0]


def _numbered_terms(block: pa.Table) -> tuple[dict[bytes, int], dict]:
    """A number for every term of a block of queries, and the term numbers of each query id."""
    number: dict[bytes, int] = {}
    queries: dict = {}
    for item, text in zip(block.column("item_id").to_pylist(), block.column("text").to_pylist()):
        own = queries.setdefault(item, set())
        for terms in term_lists(text):
            own.update([number.setdefault(t, len(number)) for t in terms])
    return number, queries


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    block = items.select("item_id", F.col("text").cast("binary").alias("text")).toArrow()  # bounded by the block's size
    number, terms_of = _numbered_terms(block)
    n_docs, n_terms, holding = term_statistics(docs, number)
    weight = np.array([int(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(number))], np.int64)
    # Terms without weight change no score.
    queries = [np.array(sorted(t for t in own if weight[t] > 0), np.int64) for own in terms_of.values()]
    ids = pa.array(list(terms_of), block.schema.field("item_id").type)
    shared = docs.sparkSession.sparkContext.broadcast((number, weight, queries, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, weight, queries, ids = shared.value
        get, found = number.get, [[] for _ in queries]
        term, doc, count, norm, doc_ids = array("q"), array("q"), array("q"), array("q"), []

        def search_part() -> None:
            keys = pa.concat_arrays(doc_ids)
            rank = np.empty(len(keys), np.int64)
            rank[pc.sort_indices(keys, null_placement="at_end").to_numpy()] = np.arange(len(keys))
            rows, counts = np.array(doc, np.int64), np.array(count, np.int64)
            impact = 1_000_000_000 * counts // (1000 * counts + 8 * np.array(norm, np.int64)[rows])
            lists = ImpactLists(np.array(term, np.int64), rows, impact, len(keys))
            for i, own in enumerate(queries):
                floor = -found[i][-1][0] if len(found[i]) == top else 1
                best, scores = lists.best(own, weight[own], rank, floor, top)
                for key, score in zip(keys.take(pa.array(best)).to_pylist(), scores.tolist()):
                    found[i].append((-score, key is None, key))
                found[i] = heapq.nsmallest(top, found[i])
            for held in (term, doc, count, norm, doc_ids):
                del held[:]

        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                doc_ids.append(part.column("doc_id"))
                for text in part.column("text"):
                    counts, n = Counter(), 0
                    for terms in term_lists(text.as_py()):
                        n += len(terms)
                        counts.update(map(get, terms))
                    counts.pop(None, None)
                    term.extend(counts.keys())
                    count.extend(counts.values())
                    doc.extend([len(norm)] * len(counts))
                    norm.append(10 + 90 * n * n_docs // max(n_terms, 1))
                if len(term) > PART_ENTRIES:
                    search_part()
        if doc_ids:
            search_part()
        rows = [(i, key, -score) for i, best in enumerate(found) for score, _, key in best]
        item, key, score = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(item, pa.int64())), pa.array(key, key_type), pa.array(score, pa.int64())], ["item_id", "doc_id", "score"]
        )

    key_type = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    types = [f"{c} {df.schema[c].dataType.simpleString()}" for df, c in ((items, "item_id"), (docs, "doc_id"))]
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"{', '.join(types)}, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for every item: ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id, text``, ``docs`` has ``doc_id, text``; other columns
    are ignored.  A score weighs the item's terms by how rare they are and by how
    often they occur in the document for its length.  Each term of an item counts
    once; rows with the same ``item_id`` are one item.  Equal scores are ranked by
    ``doc_id``, null last.  Documents without a common term are never returned, so
    an item may have fewer rows, or none.  Repeated documents are ranked as often
    as they occur.  Null and empty texts have no terms; an empty table gives no rows.

    ``docs`` is read twice for every block of items, so it should be a stored table.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    found = reduce(DataFrame.unionAll, [_search_block(docs, items.where(block == b), top) for b in range(n_blocks)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
