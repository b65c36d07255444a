"""Text expressions: tokens, shingles and the 30-bit shingle hash.

Tokens are produced by splitting on U+0020 only.  Case, punctuation, tabs,
newlines and no-break spaces stay inside tokens, and repeated spaces give
empty tokens, so ``'a  b'`` has three tokens and ``''`` has one.

A shingle is a run of ``k`` consecutive tokens joined by one space.  Its hash
is Java's ``String.hashCode`` (``h = 31*h + u`` over UTF-16 code units with
signed 32-bit wraparound) masked with ``2147483646``, which keeps 30 bits and
clears the lowest one.  The JVM computes it through ``reflect``, so the hash is
exactly the JVM's own and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mask applied to String.hashCode: clears the sign bit and the lowest bit.
SHINGLE_HASH_MASK = 2147483646


def tokens(text: Column | str) -> Column:
    """Split a text at every U+0020, keeping empty tokens at both ends."""
    return F.split(_col(text), " ", -1)


def shingles(toks: Column | str, k: int) -> Column:
    """All runs of ``k`` consecutive tokens joined by a space, in order.

    Returns an empty array when there are fewer than ``k`` tokens or the
    tokens are null.
    """
    t = _col(toks)
    n = F.size(t)
    windows = F.transform(
        F.sequence(F.lit(0), n - F.lit(k)),
        lambda i: F.array_join(F.slice(t, i + 1, k), " "),
    )
    return F.when(t.isNotNull() & (n >= F.lit(k)), windows).otherwise(
        F.array().cast("array<string>")
    )


def java_string_hash(s: Column | str) -> Column:
    """Java ``String.hashCode`` of a string as a signed 32-bit bigint; null for null."""
    c = _col(s)
    h = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), c).cast("bigint")
    return F.when(c.isNotNull(), h)


def shingle_hash(s: Column | str) -> Column:
    """The 30-bit even shingle hash: ``hashCode(s) & 2147483646``; null for null."""
    return java_string_hash(s).bitwiseAND(F.lit(SHINGLE_HASH_MASK))


def shingle_hashes(toks: Column | str, k: int) -> Column:
    """Array of shingle hashes of a token array, one per position (repeats kept).

    Takes tokens, not text: split the text in a projection of its own first
    (see ``tokens``), otherwise the split is evaluated again for every shingle.
    """
    return F.transform(shingles(_col(toks), k), shingle_hash)


def sha256_hex(text: Column | str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a string (null stays null)."""
    return F.sha2(_col(text), 256)


def utf8_text(content: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD.

    Replacement follows the maximal-subpart rule; a byte-order mark, CR
    characters and the final newline are kept.
    """
    return F.make_valid_utf8(_col(content).cast("string"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
