"""Stretches of a text that repeat a few words over and over.

A run with period ``q`` and at least four periods agrees with itself, moved by
``q`` words, over at least ``3 * q`` words.  So for periods from ``s`` to
``2 * s - 1`` every run holds a sequence of ``3 * s`` words that occurs again one
period later, and nowhere between: a nearer copy would make the period shorter.
Sequences of 3, 6, 12, ... words are therefore numbered, each length from the
one before, and only the next occurrence of each is looked at.  These seeds are
extended along their lag.  For every lag the furthest word covered is kept, so
no stretch is extended twice.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbands.llm.words import word_lists

#: A run has at least this many periods and this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Text that is searched at a time; a longer document is searched alone.
BATCH_BYTES = 4 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Small numbers for pairs; equal pairs, and only they, get the same one."""
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True)[1]


def next_occurrences(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lags 1, 2-3, 4-7, ...: places whose next ``3 * s`` words occur again that much later, with the lag."""
    size = 1
    place = np.arange(len(words) - 2)
    number = _numbered(_numbered(words[:-2], words[1:-1]), words[2:])
    while len(place):
        order = np.argsort(number, kind="stable")
        same = number[order[1:]] == number[order[:-1]]
        here, later = order[:-1][same], order[1:][same]
        lag = place[later] - place[here]
        near = (lag >= size) & (lag < 2 * size)
        yield place[here[near]], lag[near]
        again = np.zeros(len(place), bool)
        again[here] = again[later] = True
        place, number = place[again], number[again]
        behind = np.searchsorted(place, place + 3 * size)
        both = behind < len(place)
        both[both] = place[behind[both]] == place[both] + 3 * size
        place, number = place[both], _numbered(number[both], number[behind[both]])
        size *= 2


def _agreement(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal those ``lag`` later."""
    found, part = 0, 16
    most = len(words) - lag - at if step > 0 else at + 1
    while found < most:
        n = min(part, most - found)
        a = at + found if step > 0 else at - found - n + 1
        equal = (words[a : a + n] == words[a + lag : a + lag + n])[::step]
        if not equal.all():
            return found + int(equal.argmin())
        found, part = found + n, 2 * part
    return found


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of numbers as ``start, length, period``, by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    runs, covered = [], {}
    for places, lags in next_occurrences(words):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # Neighbouring seeds of one lag lie in one stretch.
        new = np.ones(len(places), bool)
        new[1:] = (np.diff(places) != 1) | (np.diff(lags) != 0)
        for at, lag in zip(places[new].tolist(), lags[new].tolist()):
            if at < covered.get(lag, 0):
                continue
            end = at + _agreement(words, at, lag, 1)
            start = at + 1 - _agreement(words, at, lag, -1)
            covered[lag] = end
            length = end + lag - start
            if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((start, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _searched(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """For each text its number of words, its runs and what stays of it."""
    numbers, begins = array("q"), [0]
    for text in texts:
        known: dict[bytes, int] = {}  # no two texts share a number, so no run reaches from one into the next
        for words in word_lists(text):
            numbers.extend([known.setdefault(w, begins[-1] + len(known)) for w in words])
        begins.append(len(numbers))
    runs_of: list[list] = [[] for _ in texts]
    runs = find_runs(np.frombuffer(numbers, np.int64))
    change = np.zeros(len(numbers) + 1, np.int64)
    for (start, length, period), text in zip(runs, np.searchsorted(begins, [r[0] for r in runs], "right") - 1):
        runs_of[text].append((start - begins[text], length, period))
        change[start + period] += 1
        change[start + length] -= 1
    keep = np.cumsum(change) == 0
    for i, text in enumerate(texts):
        at, kept = begins[i], []
        for words in word_lists(text):
            kept += compress(words, keep[at : at + len(words)].tolist()) if runs_of[i] else words
            at += len(words)
        yield begins[i + 1] - begins[i], runs_of[i], b" ".join(kept)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every whole text and keep only the first period of each.

    Returns ``doc_id, n_words, runs, text``, one row per row of ``docs``.  ``runs``
    are ``start, length, period`` in words from 0, by start, then period.  A
    word that lies in the first period of one run and further on in another is
    dropped.  The words that stay are joined by one space.  A null or empty
    text has no words; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, begin, size = [], 0, 0
            for i, text in enumerate(batch.column("text").to_pylist(), 1):
                texts.append(text or b"")
                size += len(texts[-1])
                if size > BATCH_BYTES or i == len(batch):
                    yield made(batch.column("doc_id").slice(begin, len(texts)), list(_searched(texts)))
                    texts, begin, size = [], i, 0

    def made(ids: pa.Array, found: list) -> pa.RecordBatch:
        ends = np.cumsum([0, *(len(runs) for _, runs, _ in found)])
        flat = np.array([r for _, runs, _ in found for r in runs], np.int64).reshape(-1, 3)
        fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([n for n, _, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
             pa.array([text for _, _, text in found], pa.binary())],
            ["doc_id", "n_words", "runs", "text"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {id_type}, n_words long, runs {RUNS}, text binary").withColumn(
        "text", F.col("text").cast("string")
    )


def most_repeated(runs: Column) -> Column:
    """The run with most periods, compared exactly; the first of equal ones, null if there is none."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of every document in short: their number, the most repeated one, and digests.

    ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the text that stays (see ``collapse_runs``).
    """
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = collapse_runs(docs).withColumn("most", most_repeated(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
