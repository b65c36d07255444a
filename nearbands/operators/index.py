"""The band index.

The stored index is *flat*: one row ``(band, key, n)`` per distinct band and
key, where ``n`` counts the ``(row, offset)`` entries of that key with that
band.  Repeats are kept as counts, so a key stored many times under one band
(for example a shared bulk key) costs one row, and no posting list is ever held
as a single value.  The list form of the index - one sorted array of keys per
band, repeats kept - is derived from the flat form only when asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearbands.functions.bands import band_array
from nearbands.functions.hashing import INT_MAX


def sliding_bands(
    sigs: DataFrame, key_cols: Sequence[str], sig_col: str, m: int, n: int | None = None
) -> DataFrame:
    """One row per signature row and offset: ``key..., offset, band``.

    ``n`` (here and below) is the expected signature length, used to compile
    the band expression; signatures of other lengths are still handled.
    """
    keys = list(key_cols)
    return sigs.select(*keys, F.posexplode(band_array(F.col(sig_col), m, n)).alias("offset", "band")).select(
        *keys, F.col("offset").cast("int").alias("offset"), "band"
    )


def postings(
    sigs: DataFrame, key_col: str, sig_col: str, m: int, scope: Sequence[str] = (), n: int | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Flat index ``scope..., band, key, n`` over every row of ``sigs``.

    With ``parts``, rows of one band lie together in at most so many partitions, so
    that they can be stored by band without a further shuffle.
    """
    s = list(scope)
    bands = sigs.select(*s, F.col(key_col).alias("key"), F.explode(band_array(F.col(sig_col), m, n)).alias("band"))
    if parts:
        dealt = bands.withColumn("_part", F.pmod(F.xxhash64("key"), F.lit(parts))).repartition(*s, "band", "_part")
        return dealt.groupBy(*s, "band", "_part", "key").agg(F.count(F.lit(1)).alias("n")).drop("_part")
    return bands.groupBy(*s, "band", "key").agg(F.count(F.lit(1)).alias("n"))


def linked_postings(sigs: DataFrame, key_col: str, sig_col: str, m: int, n: int | None = None) -> DataFrame:
    """Flat index that a search needs no signatures beside: ``band, key, n, n_rows, n_entries, linked``.

    ``n_rows`` counts the key's rows that have the band, which is the weight of the band
    when the key is searched for.  ``n_entries`` is the sum of ``n`` over the band.
    ``linked`` tells whether any other key has the band.  Bands of one key never lead to
    a neighbour, and most bands are such.  Rows of one band lie in one partition.
    """
    rows = sigs.select(F.col(key_col).alias("key"), band_array(F.col(sig_col), m, n).alias("_bands"))
    bands = rows.select("key", "_bands", F.array_distinct("_bands").alias("_once")).select(
        "key", "_bands", (F.size("_once") < F.size("_bands")).alias("_repeats"), F.explode("_once").alias("band")
    )
    times = F.when(F.col("_repeats"), F.size(F.filter("_bands", lambda b: b == F.col("band")))).otherwise(1)
    flat = bands.select("band", "key", times.alias("_times")).repartition("band").groupBy("band", "key").agg(
        F.sum("_times").alias("n"), F.count(F.lit(1)).alias("n_rows")
    )
    band = Window.partitionBy("band")
    return flat.withColumns({"n_entries": F.sum("n").over(band), "linked": F.count(F.lit(1)).over(band) > 1})


def merge_postings(flat: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Combine flat postings that may repeat a ``(band, key)`` (appended deltas)."""
    return flat.groupBy(*scope, "band", "key").agg(F.sum("n").alias("n"))


def posting_lists(flat: DataFrame) -> DataFrame:
    """List form: ``band, keys, n_entries``; keys ascending by code point, repeats kept.

    Keys are first reduced to ``(key, n)`` pairs, so the per-band list that is
    gathered has one element per distinct key before it is expanded.  Bands that an
    index marks as those of a single key are listed without gathering.
    """
    if "linked" in flat.columns:
        alone = flat.where(~F.col("linked")).select("band", F.array_repeat("key", F.col("n").cast("int")).alias("keys"), "n_entries")
        return posting_lists(flat.where("linked").select("band", "key", "n")).unionByName(alone)
    grouped = flat.groupBy("band").agg(
        F.sort_array(F.collect_list(F.struct("key", "n"))).alias("_kn"),
        F.sum("n").alias("n_entries"),
    )
    return grouped.select(
        "band",
        F.flatten(F.transform("_kn", lambda s: F.array_repeat(s["key"], s["n"].cast("int")))).alias("keys"),
        F.col("n_entries").cast("bigint").alias("n_entries"),
    )


def band_sizes(flat: DataFrame) -> DataFrame:
    """``band, n_entries, n_keys`` per band."""
    return flat.groupBy("band").agg(
        F.sum("n").cast("bigint").alias("n_entries"), F.count(F.lit(1)).cast("bigint").alias("n_keys")
    )


def cap_postings(flat: DataFrame, cap: int) -> tuple[DataFrame, DataFrame]:
    """Split the index at ``cap`` entries per band.

    Returns ``(kept, dropped)``: ``kept`` holds the flat rows of bands with at
    most ``cap`` entries; ``dropped`` lists ``band, n_entries`` of the others.
    Bands are dropped whole, never truncated.  An index that holds ``n_entries`` is not counted again.
    """
    if "n_entries" in flat.columns:
        dropped = flat.where(F.col("n_entries") > cap).select("band", "n_entries").distinct()
        return flat.where(F.col("n_entries") <= cap), dropped
    sizes = band_sizes(flat)
    dropped = sizes.where(F.col("n_entries") > cap).select("band", "n_entries")
    kept = flat.join(sizes.where(F.col("n_entries") <= cap).select("band"), "band", "left_semi")
    return kept, dropped


def hot_bands(flat: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` bands with most entries (ties by band): ``rank, band, n_entries, n_keys``."""
    best = band_sizes(flat).orderBy(F.desc("n_entries"), F.asc("band")).limit(top)
    w = Window.orderBy(F.desc("n_entries"), F.asc("band"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "band", "n_entries", "n_keys"
    )


def index_profile(sigs: DataFrame, key_col: str, sig_col: str, m: int, n: int | None = None) -> DataFrame:
    """One-row summary of the index built over ``sigs``."""
    flat = postings(sigs, key_col, sig_col, m, n=n)
    sizes = band_sizes(flat)
    band_summary = sizes.agg(
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("bigint").alias("n_entries"),
        F.count(F.lit(1)).cast("bigint").alias("n_bands"),
        F.coalesce(F.max("n_entries"), F.lit(0)).cast("bigint").alias("max_entries"),
        F.count(F.when(F.col("n_entries") == 1, 1)).cast("bigint").alias("singleton_bands"),
    )
    all_max = F.forall(F.col(sig_col), lambda v: v == F.lit(INT_MAX))
    row_summary = sigs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct(F.col(key_col)).cast("bigint").alias("n_keys"),
        F.count(F.when(all_max, 1)).cast("bigint").alias("max_value_rows"),
    )
    cols = ["n_rows", "n_keys", "n_entries", "n_bands", "max_entries", "singleton_bands", "max_value_rows"]
    # Both sides are single rows: stack them and keep the non-null value of each column.
    stacked = row_summary.unionByName(band_summary, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
