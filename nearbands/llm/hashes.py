"""Rolling hashes of bytes, words and windows as numpy arrays."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Arrays of eight bytes for each byte of text are made for pieces of this size.
PIECE = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_OF_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE + 4096), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= PIECE + 4096:
            _powers[int(base)] = known
    return known[:n]


def powers_at(exponents: np.ndarray) -> np.ndarray:
    """What a span's sum is multiplied with when the span moves on by so many places."""
    return powers(_BASE, int(exponents.max(initial=0)) + 1)[exponents]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def spans_hashed(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)`` of the values behind ``sums``."""
    return mixed((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def windows_hashed(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each window of ``width`` values, by the window's start."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values)
    return mixed((sums[width:] - sums[:n]) * powers(_BASE_INVERSE, n))


def byte_values(text: bytes) -> np.ndarray:
    return _OF_BYTE[np.frombuffer(text, np.uint8)]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and the index of each text's first word (and the end).

    Words are runs of bytes other than ASCII white space.
    """
    joined = b"\n".join(texts) + b"\n" if texts else b""
    data = np.frombuffer(joined, np.uint8)
    hashes, starts_at, begin = [], [], 0
    while begin < len(data):
        end = begin + PIECE
        while end < len(data) and not _SPACE[data[end - 1]]:
            end += 1
        piece = data[begin:end]
        space = np.concatenate(([True], _SPACE[piece], [True]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes.append(spans_hashed(prefix_sums(_OF_BYTE[piece]), starts, ends))
        starts_at.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    text_begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), text_begins)


def unique_marked(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes in order; the lowest bit tells whether one occurs again."""
    found, counts = np.unique(hashes & ~np.uint64(1), return_counts=True)
    return found | (counts > 1).astype(np.uint64)


def repeated_among(marked: list[np.ndarray]) -> np.ndarray:
    """The sorted hashes (lowest bit 0) that occur twice or more over all lists of ``unique_marked``."""
    every = np.sort(np.concatenate(marked))
    own = every >> np.uint64(1)
    again = (every & np.uint64(1)).astype(bool)
    again[1:] |= own[1:] == own[:-1]
    return np.unique(own[again]) << np.uint64(1)


def is_in(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), bool)
    at = np.searchsorted(sorted_set, values)
    at[at == len(sorted_set)] = 0
    return sorted_set[at] == values
