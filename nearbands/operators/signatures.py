"""Shingle tables and MinHash signing.

``sign_texts`` turns every input row into one signature.  The default plan
explodes shingles into rows where the text is read, hashes them on the JVM and
takes ``n`` ``min`` aggregates grouped by the row's identity.  Only the partial
minima of each row are shuffled, neither texts nor shingles.

The ``arrays`` plan computes ``array_min`` over a hashed shingle array inside
each row.  It needs no shuffle and no state, which suits streams, but runs the
lambdas interpreted and is slower on large batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbands.functions.hashing import INT_MAX, HashFamily, affine_hash, wrap32
from nearbands.functions.text import shingle_hash, shingles, tokens

SIGNATURE = "min_hashes"


def word_shingles(df: DataFrame, id_cols: Sequence[str], text_col: str, k: int) -> DataFrame:
    """Every ``k``-word shingle with its 0-based start position: ``id..., pos, shingle``."""
    ids = list(id_cols)
    toks = df.select(*ids, tokens(F.col(text_col)).alias("_tokens"))
    return toks.select(*ids, F.posexplode(shingles(F.col("_tokens"), k)).alias("pos", "shingle")).select(
        *ids, F.col("pos").cast("int").alias("pos"), "shingle"
    )


def hashed_shingle_sets(df: DataFrame, id_cols: Sequence[str], text_col: str, k: int) -> DataFrame:
    """Distinct 30-bit shingle hashes of each row: ``id..., shingle_hash``."""
    ids = list(id_cols)
    toks = df.select(*ids, tokens(F.col(text_col)).alias("_tokens"))
    return (
        toks.select(*ids, F.explode(shingles(F.col("_tokens"), k)).alias("_sh"))
        .select(*ids, shingle_hash(F.col("_sh")).alias("shingle_hash"))
        .distinct()
    )


def _signature(mins: list[Column]) -> Column:
    return F.array(*[F.coalesce(m, F.lit(INT_MAX)) for m in mins]).alias(SIGNATURE)


def sign_texts(
    df: DataFrame,
    text_col: str,
    k: int,
    family: HashFamily,
    id_cols: Sequence[str],
    carry_cols: Sequence[str] = (),
    method: str = "aggregate",
) -> DataFrame:
    """One MinHash signature per row.

    ``id_cols`` must identify rows uniquely (two equal rows need different ids
    to stay two rows); ``carry_cols`` are copied to the output.  Null text and
    texts with fewer than ``k`` tokens get ``n`` copies of 2147483647.
    Returns ``id_cols + carry_cols + [min_hashes]``.
    """
    cols = list(dict.fromkeys([*id_cols, *carry_cols]))
    toks = df.select(*cols, tokens(F.col(text_col)).alias("_tokens"))
    if method == "arrays":
        hashed = toks.select(
            *cols, F.transform(shingles(F.col("_tokens"), k), shingle_hash).alias("_xs")
        )
        mins = [F.array_min(F.transform(F.col("_xs"), _affine(a, b))) for a, b in family.pairs]
        return hashed.select(*cols, _signature(mins))
    if method != "aggregate":
        raise ValueError(f"unknown signing method {method!r}")
    exploded = toks.select(*cols, F.explode_outer(shingles(F.col("_tokens"), k)).alias("_sh"))
    hashed = exploded.select(*cols, shingle_hash(F.col("_sh")).alias("_x"))
    mins = [F.min(h) for h in family.hashes(F.col("_x"))]
    return hashed.groupBy(*cols).agg(_signature(mins))


def _affine(a: int, b: int):
    """One-argument lambda applying ``h(x) = a*x + b`` (for higher-order functions)."""
    return lambda x: affine_hash(x, a, b)


def sign_integer_sets(
    df: DataFrame, group_cols: Sequence[str], item_col: str, family: HashFamily
) -> DataFrame:
    """MinHash of the set of integers of each group.

    Items are taken as signed 32-bit integers (wrapped if wider); repeats and
    nulls change nothing, and a group with no item gets 2147483647 values.
    ``min`` is a plain aggregate, so no set is ever materialised.
    """
    x = wrap32(F.col(item_col).cast("bigint"))
    mins = [F.min(h) for h in family.hashes(x)]
    return df.groupBy(*group_cols).agg(_signature(mins))
