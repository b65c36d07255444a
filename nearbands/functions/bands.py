"""Sliding bands: overlapping windows of ``m`` signature values.

For a signature of ``n`` values there are ``n - m + 1`` bands, at offsets
``0 .. n-m``.  A band is the decimal values of its window joined by ``-``, so
``[1, -2, 3]`` gives ``1--2-3``.  The band string carries no offset: equal
windows at different offsets are the same band.  Signatures shorter than ``m``
have no bands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_SEPARATOR = "-"


def band_array(signature: Column | str, m: int, n: int | None = None) -> Column:
    """Array of the signature's bands in offset order (empty if shorter than ``m``).

    ``n`` is the expected signature length.  Signatures of that length get a
    fixed list of ``n - m + 1`` concatenations, which Spark compiles; any
    other length falls back to the general form over ``sequence``/``slice``.
    """
    sig = F.col(signature) if isinstance(signature, str) else signature
    general = _band_array_any_length(sig, m)
    if n is None or n < m:
        return general
    fixed = F.array(*[
        F.concat_ws(BAND_SEPARATOR, *[sig.getItem(j + i).cast("string") for i in range(m)])
        for j in range(n - m + 1)
    ])
    return F.when(F.size(sig) == F.lit(n), fixed).otherwise(general)


def _band_array_any_length(sig: Column, m: int) -> Column:
    n = F.size(sig)
    windows = F.transform(
        F.sequence(F.lit(0), n - F.lit(m)),
        lambda j: F.array_join(F.slice(sig, j + 1, m).cast("array<string>"), BAND_SEPARATOR),
    )
    return F.when(sig.isNotNull() & (n >= F.lit(m)), windows).otherwise(
        F.array().cast("array<string>")
    )
