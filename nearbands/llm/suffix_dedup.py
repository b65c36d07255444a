"""Removal of long byte strings that occur twice or more, by run-length indexes.

One suffix index of a whole corpus cannot be split over tasks.  But equal
strings of ``width`` bytes have the same smallest hash among their short grams,
so all their occurrences can be brought together by it: a text is cut into
segments whose windows share that hash, and segments whose hash is found only
once in the corpus cannot repeat anything and stay where they are.  The
others meet in one bucket, where a run-length compressed Burrows-Wheeler index
of the distinct segments gives matching statistics for every position.

A hash may be shared by more text than one index should hold, when one passage
stands between ever new neighbours.  The windows of such segments are compared
as hashes of the whole string, which spread over all buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearbands.llm.consult import consult, dealt
from nearbands.llm.hashes import PIECE, byte_values, is_in, repeated_among, unique_marked, windows_hashed
from nearbands.llm.run_index import RunIndex
from nearbands.llm.substring_dedup import covered

#: Windows that share one hash and are still indexed together.
INDEXED_WINDOWS = 400_000
#: Text of one index; more segments of a bucket go into further ones.
INDEX_BYTES = 1 << 20
ONCE, AGAIN, CROWDED = 0, 1, 2
_PLACE_BITS = np.uint64(21)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values, from running minima of fixed blocks."""
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


class Segments:
    """Runs of windows of a group's texts whose smallest gram hash is the same.

    ``start`` and ``windows`` give a segment's place in the joined texts and
    its number of windows, ``key`` the hash and ``grams`` how many places in
    the segment have it, one after the other, as their window's smallest.
    """

    def __init__(self, texts: list[bytes], width: int):
        self.joined, self.width = b"".join(texts), width
        gram = width // 3  # long enough that common lines are no grams of their own
        lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(lengths)
        starts, values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for begin in range(0, len(self.joined) - width + 1, PIECE):
            grams = windows_hashed(byte_values(self.joined[begin : begin + PIECE + width - 1]), gram)
            # The place in the low bits tells equal grams apart; the first one counts.
            placed = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
            least = sliding_minima(placed, width - gram + 1)
            change = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
            starts.append(change + begin)
            values.append(least[change])
        starts, values = np.concatenate(starts), np.concatenate(values)
        long_enough = lengths >= width
        borders = np.concatenate(((self.ends - lengths)[long_enough], (self.ends - width + 1)[long_enough]))
        cuts = np.unique(np.concatenate((starts, borders)))
        stops = np.append(cuts[1:], cuts[-1:] + 1)
        text = np.minimum(np.searchsorted(self.ends, cuts, "right"), len(texts) - 1)
        inside = cuts + width <= self.ends[text] if len(cuts) else np.zeros(0, bool)
        key = values[np.searchsorted(starts, cuts, "right") - 1] >> _PLACE_BITS if len(cuts) else values
        cuts, stops, text, key = cuts[inside], stops[inside], text[inside], key[inside]
        new = np.ones(len(cuts), bool)
        new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(cuts)) - 1
        self.start, self.key, self.grams = cuts[first], key[first] << np.uint64(1), last - first + 1
        self.windows = stops[last] - self.start
        self.keys, self.key_at = np.unique(self.key, return_inverse=True)

    def bytes_of(self, i: int) -> bytes:
        return self.joined[self.start[i] : self.start[i] + self.windows[i] + self.width - 1]

    def distinct(self, state: np.ndarray, wanted: int) -> tuple[dict[bytes, list[int]], np.ndarray]:
        """The distinct segments in a state, in order, each with where it stands; and their keys."""
        found: dict[bytes, list[int]] = {}
        for i in np.flatnonzero(state[self.key_at] == wanted):
            found.setdefault(self.bytes_of(i), []).append(i)
        return found, np.array([self.key[at[0]] for at in found.values()], np.uint64)


def _window_hashes(segments: list[bytes], width: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(windows_hashed(byte_values(s), width) for s in segments)])


def repeated_windows(segments: dict[bytes, bool], width: int) -> dict[bytes, np.ndarray]:
    """For each distinct segment, which of its windows occur again; True marks segments found twice or more."""
    found = {s: np.ones(len(s) - width + 1, bool) for s, again in segments.items() if again}
    if len(found) < len(segments):
        index = RunIndex(list(segments))
        longest = index.longest_matches(least=width)
        for segment, begin in zip(segments, index.begins):
            if segment not in found:
                found[segment] = longest[begin : begin + len(segment) - width + 1] >= width
    return found


def remove_repeated_strings(docs: DataFrame, width: int = 400, carry: list[str] = ()) -> DataFrame:
    """Remove each byte that lies in a string of ``width`` bytes found twice or more.

    Texts count as UTF-8 bytes; strings stay within one document, may overlap
    and are judged on the input, so every copy goes.  Returns ``doc_id, kept,
    n_bytes, n_removed, n_spans`` for every row of ``docs``: ``kept`` has the
    bytes that stay (a cut may split a character), ``n_spans`` the number of
    removed runs.  A null text is empty.  Repeated rows are copies of each other.
    """

    def ask(texts, n_buckets):
        found = Segments(texts, width)
        counts = np.zeros((len(found.keys), 2), np.int64)
        np.add.at(counts, found.key_at, np.stack((found.grams, found.windows), axis=1))
        for bucket, at in dealt(found.keys, n_buckets):
            yield bucket, (found.keys[at], counts[at].astype(np.uint32))

    def answer(asked):
        keys, place = np.unique(np.concatenate([k for k, _ in asked]), return_inverse=True)
        counts = np.zeros((len(keys), 2), np.int64)
        np.add.at(counts, place, np.concatenate([c for _, c in asked]))
        state = np.where(counts[:, 0] < 2, ONCE, np.where(counts[:, 1] > INDEXED_WINDOWS, CROWDED, AGAIN))
        return np.split(state[place].astype(np.uint8), np.cumsum([len(k) for k, _ in asked])[:-1])

    def ask_more(texts, n_buckets, replies):
        found = Segments(texts, width)
        state = np.zeros(len(found.keys), np.uint8)
        for bucket, at in dealt(found.keys, n_buckets):
            state[at] = replies[bucket]
        yield -1, state
        indexed, keys = found.distinct(state, AGAIN)
        segments, again = list(indexed), [len(at) > 1 for at in indexed.values()]
        hashes = unique_marked(_window_hashes([found.bytes_of(i) for i in np.flatnonzero(state[found.key_at] == CROWDED)], width))
        to_index, to_count = dict(dealt(keys, n_buckets)), dict(dealt(hashes, n_buckets))
        for bucket in to_index.keys() | to_count.keys():
            at = to_index.get(bucket, [])
            yield bucket, (keys[at] if len(at) else keys[:0], [segments[i] for i in at], [again[i] for i in at],
                           hashes[to_count[bucket]] if bucket in to_count else hashes[:0])

    def answer_more(asked):
        by_key: dict[int, dict[bytes, bool]] = {}
        for keys, segments, again, _ in asked:
            for key, segment, more in zip(keys.tolist(), segments, again):
                same = by_key.setdefault(key, {})
                same[segment] = more or segment in same
        found: dict[bytes, np.ndarray] = {}
        batch: dict[bytes, bool] = {}
        size = 0
        for same in by_key.values():
            if all(same.values()):
                found |= repeated_windows(same, width)
                continue
            batch |= same
            size += sum(map(len, same))
            if size > INDEX_BYTES:
                found |= repeated_windows(batch, width)
                batch, size = {}, 0
        found |= repeated_windows(batch, width)
        counted = repeated_among([hashes for *_, hashes in asked])
        return [
            ([np.packbits(found[s]) for s in segments], np.packbits(is_in(hashes & ~np.uint64(1), counted)))
            for _, segments, _, hashes in asked
        ]

    def conclude(texts, n_buckets, replies):
        found = Segments(texts, width)
        state = replies[-1]
        starts = [np.zeros(0, np.int64)]
        indexed, keys = found.distinct(state, AGAIN)
        places = list(indexed.values())
        for bucket, at in dealt(keys, n_buckets):
            for i, bits in zip(at, replies[bucket][0]):
                own = places[i]
                again = np.flatnonzero(np.unpackbits(bits, count=found.windows[own[0]]))
                starts += [found.start[k] + again for k in own]
        crowded = np.flatnonzero(state[found.key_at] == CROWDED)
        windows = _window_hashes([found.bytes_of(i) for i in crowded], width)
        hashes = unique_marked(windows)
        again = np.zeros(len(hashes), bool)
        for bucket, at in dealt(hashes, n_buckets):
            again[at] = np.unpackbits(replies[bucket][1], count=len(at))
        hit = is_in(windows & ~np.uint64(1), hashes[again] & ~np.uint64(1))
        if len(crowded):
            starts.append(np.concatenate([found.start[i] + np.arange(found.windows[i]) for i in crowded])[hit])
        gone = covered(np.concatenate(starts), width, len(found.joined))
        kept, removed, spans, begin = [], [], [], 0
        for text, end in zip(texts, found.ends.tolist()):
            own = gone[begin:end]
            begin = end
            removed.append(int(np.count_nonzero(own)))
            if not removed[-1]:
                kept.append(text)
                spans.append(0)
                continue
            kept.append(np.frombuffer(text, np.uint8)[~own].tobytes())
            spans.append(int(own[0]) + int(np.count_nonzero(own[1:] & ~own[:-1])))
        return {
            "kept": pa.array(kept, pa.binary()),
            "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
        }

    columns = "kept binary, n_bytes long, n_removed long, n_spans long"
    return consult(docs, ask, answer, ask_more, answer_more, conclude, columns, carry)
