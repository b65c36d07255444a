"""A run-length compressed Burrows-Wheeler index of a set of texts.

Only the text positions at the ends of runs of the transform are sampled.  How
long a suffix agrees with its neighbour in sorted order is computed for these
samples alone: inside a run the agreement is one less than that of the suffix
one place before it in the text.  One pass over the text therefore gives the
matching statistic of every position, and the work for repetitive texts
follows the number of runs.
"""

from __future__ import annotations

import numpy as np

from nearbands.llm.hashes import mixed, powers_at, prefix_sums


class RunIndex:
    def __init__(self, texts: list[bytes]):
        """``texts`` must not be empty; together they may have up to 2**31 bytes."""
        self.lengths = np.array([len(t) for t in texts], np.int64)
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
        self.begins = np.cumsum(np.concatenate(([0], self.lengths[:-1] + 1)))
        # Every text ends in a symbol of its own, so no match crosses a border.
        self.symbols = data + len(texts)
        self.symbols[self.begins + self.lengths] = np.arange(len(texts))
        self.order = self._suffix_order()
        before = self.symbols[self.order - 1]
        change = before[1:] != before[:-1]
        #: Sorted places that start a run and that end one.
        self.run_starts = np.flatnonzero(np.concatenate(([True], change)))
        self.run_ends = np.flatnonzero(np.concatenate((change, [True])))

    def _suffix_order(self) -> np.ndarray:
        """Suffixes in sorted order, by prefix doubling over those still tied."""
        n = len(self.symbols)
        bits = max(int(self.symbols.max()).bit_length(), 1)
        depth = 63 // bits
        # The first sort is by as many symbols as fit into one integer.
        padded = np.concatenate((self.symbols, np.zeros(depth, np.int64)))
        first = np.zeros(n, np.int64)
        for k in range(depth):
            first = first << bits | padded[k : k + n]
        order = np.argsort(first)
        rank = np.empty(n, np.int64)
        rank[order] = _group_starts(first[order])
        tied = order.copy()
        while len(tied):
            keys = rank[tied] << 32 | rank[np.minimum(tied + depth, n - 1)]
            by_key = np.argsort(keys)
            tied, keys = tied[by_key], keys[by_key]
            old = _group_starts(keys >> 32)
            new = _group_starts(keys)
            rank[tied] = (keys >> 32) + new - old
            alone = np.concatenate(([True], keys[1:] != keys[:-1])) & np.concatenate((keys[1:] != keys[:-1], [True]))
            tied, depth = tied[~alone], depth * 2
        order[rank] = np.arange(n)
        return order

    def _agree(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the suffixes at ``a`` and ``b`` have the first ``length`` symbols in common, by prefix hashes."""
        sums, far, near = self._sums, np.maximum(a, b), np.minimum(a, b)
        fits = far + length < len(sums)
        length = np.where(fits, length, 0)
        return fits & ((sums[near + length] - sums[near]) * powers_at(far - near) == sums[far + length] - sums[far])

    def _agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``."""
        low = np.zeros(len(a), np.int64)
        step = 1 << int(self.lengths.max()).bit_length()
        while step:
            low += np.where(self._agree(a, b, low + step), step, 0)
            step >>= 1
        return low

    def _statistics(self, samples: np.ndarray, neighbours: np.ndarray, least: int) -> np.ndarray:
        reach = np.zeros(len(self.symbols), np.int64)
        long_enough = self._agree(samples, neighbours, least)
        samples, neighbours = samples[long_enough], neighbours[long_enough]
        reach[samples] = samples + self._agreement(samples, neighbours)
        places = np.arange(len(reach))
        return np.maximum(np.maximum.accumulate(reach) - places, 0)

    def longest_matches(self, least: int = 1) -> np.ndarray:
        """For every position, the length of the longest string from there that occurs again anywhere.

        Lengths under ``least`` are not exact: samples that agree on less are passed over.
        """
        self._sums = prefix_sums(mixed(self.symbols.astype(np.uint64)))
        starts, ends = self.run_starts[1:], self.run_ends[:-1]
        return np.maximum(
            self._statistics(self.order[starts], self.order[starts - 1], least),
            self._statistics(self.order[ends], self.order[ends + 1], least),
        )


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For each place of a sorted array, the first place with the same value."""
    first = np.arange(len(ordered))
    first[1:][ordered[1:] == ordered[:-1]] = 0
    return np.maximum.accumulate(first)
