"""Affine hash families with signed 32-bit wraparound.

Signing applies ``h_i(x) = a_i * x + b_i`` to every shingle hash ``x`` and
keeps the minimum per ``i``.  The product is taken in 32-bit two's-complement
arithmetic: the result wraps into ``-2147483648 .. 2147483647``.  Spark runs in
ANSI mode, where ``int`` overflow raises, so the arithmetic is done in
``bigint`` (``|a*x + b| < 2**63`` for 32-bit operands) and wrapped by masking.

A family is a short list of ``(a, b)`` pairs.  It becomes literals in the
plan, so every executor applies the same functions and signatures from
different runs stay comparable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Signature value of an empty shingle set (Java's Int.MAX_VALUE).
INT_MAX = 2147483647

_LOW32 = 0xFFFFFFFF
_SIGN32 = 0x80000000
# Upper bound on the signature length accepted from a parameter table.
MAX_FAMILY_SIZE = 4096


def to_int32(v: int) -> int:
    """Python-side signed 32-bit wrap of an integer."""
    v &= _LOW32
    return v - (1 << 32) if v & _SIGN32 else v


def wrap32(c: Column) -> Column:
    """Wrap a bigint expression into the signed 32-bit range."""
    return c.bitwiseAND(F.lit(_LOW32)).bitwiseXOR(F.lit(_SIGN32)) - F.lit(_SIGN32)


def affine_hash(x: Column, a: int, b: int) -> Column:
    """``wrap32(a * x + b)`` for a signed 32-bit ``x`` held in a bigint column."""
    return wrap32(x * F.lit(to_int32(a)) + F.lit(to_int32(b)))


@dataclass(frozen=True)
class HashFamily:
    """An ordered list of affine hash coefficients ``(a_i, b_i)``."""

    pairs: tuple[tuple[int, int], ...]
    name: str = ""

    @property
    def n(self) -> int:
        return len(self.pairs)

    def hashes(self, x: Column) -> list[Column]:
        """The ``n`` hashed values of ``x``, in function order."""
        return [affine_hash(x, a, b) for a, b in self.pairs]

    def as_rows(self) -> list[tuple[int, int, int]]:
        return [(i, a, b) for i, (a, b) in enumerate(self.pairs)]

    @staticmethod
    def fixed(n: int, name: str = "") -> "HashFamily":
        """The fixed family: ``n`` copies of ``(367*n, 263*n)``."""
        return HashFamily(tuple((367 * n, 263 * n) for _ in range(n)), name or f"fixed_{n}")


def load_family(params: DataFrame, param_set: str) -> HashFamily:
    """Read one family from a ``(param_set, fn_index, a, b)`` table.

    The family is a handful of coefficients that become plan literals, so it is
    fetched to the driver; its size is checked first.
    """
    rows = (
        params.where(F.col("param_set") == F.lit(param_set))
        .select(F.col("fn_index").cast("int").alias("i"), "a", "b")
        .distinct()
        .limit(MAX_FAMILY_SIZE + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"unknown hash parameter set {param_set!r}")
    if len(rows) > MAX_FAMILY_SIZE:
        raise ValueError(f"parameter set {param_set!r} exceeds {MAX_FAMILY_SIZE} functions")
    by_index = {}
    for r in rows:
        if r.i in by_index and by_index[r.i] != (r.a, r.b):
            raise ValueError(f"parameter set {param_set!r} has two rows for index {r.i}")
        by_index[r.i] = (int(r.a), int(r.b))
    if sorted(by_index) != list(range(len(by_index))):
        raise ValueError(f"parameter set {param_set!r} does not number its functions 0..n-1")
    return HashFamily(tuple(by_index[i] for i in range(len(by_index))), param_set)
