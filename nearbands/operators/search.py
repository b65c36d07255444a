"""Band-collision search.

With ``bands(r)`` the band set of a signature row ``r``, the score of a stored
key ``d`` for a query key ``q`` is

    score(q, d) = sum over rows r of q, rows s of d, of
                  #{offset j : band j of s is in bands(r)}

which factors over bands:  ``score(q, d) = sum_B w_q(B) * c_d(B)`` where
``w_q(B)`` counts q's rows whose band set holds ``B`` (the *query profile*) and
``c_d(B)`` counts d's ``(row, offset)`` entries with band ``B`` (the flat
index).  Every search is therefore one equi-join on ``band`` of two
pre-aggregated tables followed by a sum; no membership test or nested loop is
involved.

Hot bands - boilerplate, empty documents, bulk keys - make the join of a band
with itself quadratic.  ``top_neighbors`` removes that cost and stays exact.  It
joins only rare bands.  A key that shares no rare band with a query is scored by
common bands alone.  By these, most keys look the same as many others, and the
best ones are found by a threshold search (``best_by_common_bands``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearbands.functions.bands import band_array
from nearbands.plans.store import ensure_checkpoint_dir

#: Index rows of a band that one join key takes.
BAND_PART = 10_000
#: Bands that may be split.  Any other band has fewer rows than each of these.
SPLIT_BANDS = 1000
#: Stored keys from which on a band is common.
COMMON_BAND = 50
#: Rows of each common band that a threshold search reads first.
FRONT_ROWS = 30
#: Classes of each common band, by weight and by smallest keys, that others are measured against.
LEADERS = 5
#: Common bands up to which their list is sent to every task.
BROADCAST_BANDS = 100_000


def split_hot_bands(
    asking: DataFrame, stored: DataFrame, member: str, scope: Sequence[str] = (), part_rows: int = BAND_PART
) -> tuple[DataFrame, DataFrame]:
    """Add ``part`` to both sides of a join on ``scope..., band``, so that it can join on all of these.

    Each row of ``stored`` gets one part, by its ``member``; rows of ``asking``
    are repeated for all parts of their band.  Bands of up to ``part_rows`` rows
    have one part.
    """
    keys = [*scope, "band"]
    sizes = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_rows)
    hottest = sizes.orderBy(F.desc("_n"), *keys).limit(SPLIT_BANDS)  # so few rows can be broadcast
    parts = F.broadcast(hottest.select(*keys, F.ceil(F.col("_n") / part_rows).cast("int").alias("_parts")))
    n = F.coalesce("_parts", F.lit(1))
    dealt = stored.join(parts, keys, "left").withColumn("part", F.pmod(F.xxhash64(member), n).cast("int")).drop("_parts")
    repeated = asking.join(parts, keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts")
    return repeated, dealt


def query_profile(
    sigs: DataFrame, key_col: str, sig_col: str, m: int, scope: Sequence[str] = (), n: int | None = None
) -> DataFrame:
    """``scope..., q, band, w``: w = number of q's rows whose band set holds the band."""
    s = list(scope)
    per_row = sigs.select(
        *s, F.col(key_col).alias("q"), F.explode(F.array_distinct(band_array(F.col(sig_col), m, n))).alias("band")
    )
    return per_row.groupBy(*s, "q", "band").agg(F.count(F.lit(1)).alias("w"))


def stored_profiles(flat: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Query profile (``q, band, w``) of stored keys, all or those in ``keys``, read from an index by ``linked_postings``."""
    asked = flat if keys is None else flat.join(keys.select("key").distinct(), "key", "left_semi")
    return asked.select(F.col("key").alias("q"), "band", F.col("n_rows").alias("w"))


def collision_scores(
    qprof: DataFrame, flat: DataFrame, exclude_self: bool = True, scope: Sequence[str] = ()
) -> DataFrame:
    """Every candidate with its exact score: ``scope..., q, d, score`` (score >= 1)."""
    s = list(scope)
    idx = flat.select(*s, "band", F.col("key").alias("d"), F.col("n").alias("c"))
    asking, stored = split_hot_bands(qprof, idx, "d", s)
    joined = asking.join(stored, [*s, "band", "part"], "inner")
    if exclude_self:
        joined = joined.where(F.col("q") != F.col("d"))
    return joined.groupBy(*s, "q", "d").agg(F.sum(F.col("w") * F.col("c")).alias("score"))


def _classes(df: DataFrame, scope: list[str], key: str, weight: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Group keys with the same bands and weights: ``scope..., key, name`` and ``scope..., name, band, weight``."""
    # Two independent 64-bit hashes of each (band, weight) pair, combined with
    # XOR over the key's distinct bands, plus the number of bands.
    h1 = F.xxhash64(F.col("band"), F.col(weight))
    h2 = F.xxhash64(F.col(weight), F.col("band"), F.lit("profile"))
    members = df.groupBy(*scope, key).agg(
        F.struct(
            F.bit_xor(h1).alias("f1"), F.bit_xor(h2).alias("f2"), F.count(F.lit(1)).alias("nb")
        ).alias(name)
    )
    first = members.groupBy(*scope, name).agg(F.min(key).alias(key))
    return members, df.join(first, [*scope, key]).select(*scope, name, "band", weight)


def _first_rows(df: DataFrame, by: list[str], order: list, keep: int) -> DataFrame:
    return df.withColumn("_r", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("_r") <= keep).drop("_r")


def _contenders(keys: DataFrame, bands: DataFrame, keep: int, s: list[str], leaders: int = LEADERS) -> DataFrame:
    """``keys`` without those that can be among the ``keep`` best of no query.

    ``keys`` is ``scope..., dc, d`` with the first ``keep`` members of each class and
    ``bands`` is ``scope..., dc, band, c``.  If a class has at least the weight of another
    one in each of its bands, its members score at least as well for every query.  Keys of
    the other class that come after ``keep`` such members are therefore never needed.
    Only a few leading classes of each band are tried, so that the work grows with ``bands``.
    """
    full = keys.groupBy(*s, "dc").agg(F.count(F.lit(1)).alias("_n"), F.max("d").alias("last")).where(F.col("_n") == keep)
    weights = bands.groupBy(*s, "dc").agg(F.sum("c").alias("weight"))
    able = bands.join(full.drop("_n").join(weights, [*s, "dc"]), [*s, "dc"])
    by_band = Window.partitionBy(*s, "band")
    heaviest = F.row_number().over(by_band.orderBy(F.desc("weight"), F.asc("last")))
    earliest = F.row_number().over(by_band.orderBy(F.asc("last"), F.desc("weight")))
    chosen = able.withColumn("_h", heaviest).withColumn("_e", earliest).where(F.least("_h", "_e") <= leaders)
    leading = able.join(chosen.select(*s, "dc").distinct(), [*s, "dc"], "left_semi").select(
        *s, "band", F.col("dc").alias("leader"), F.col("c").alias("most"), "last"
    )
    covered = bands.join(leading, [*s, "band"]).where("most >= c").groupBy(*s, "dc", "leader").agg(
        F.count(F.lit(1)).alias("_n"), F.min("last").alias("last")
    )
    limits = covered.where(F.col("_n") == F.col("dc.nb")).groupBy(*s, "dc").agg(F.min("last").alias("last"))
    return keys.join(limits, [*s, "dc"], "left").where("last IS NULL OR d <= last").drop("last")


def summed_scores(pairs: DataFrame, by: list[str]) -> DataFrame:
    """``by..., dc, score`` from ``by..., dc, w, c``: the exact score of every candidate ``dc``."""
    return pairs.groupBy(*by, "dc").agg(F.sum(F.col("w") * F.col("c")).alias("score"))


def best_by_common_bands(
    asking: DataFrame, stored: DataFrame, keep: int, scope: Sequence[str] = (),
    front_rows: int = FRONT_ROWS, part_rows: int = BAND_PART,
) -> DataFrame:
    """The ``keep`` best keys of each query by the given bands: ``scope..., q, d, score``.

    ``asking`` is ``scope..., q, band, w`` and ``stored`` is ``scope..., band, d, c``.
    Keys with identical rows score identically, so they are grouped into classes by a
    128-bit fingerprint, and only the first ``keep`` members of a class are expanded.
    Classes that others outdo in every band are left out (``_contenders``), so that a
    group of near copies with many different profiles leaves few to compare.

    The remaining classes meet in a threshold search (Fagin, Lotem and Naor, 2001).  Every band lists
    its classes by falling ``c``, then by key.  Those among the first ``front_rows`` of
    any band are scored in full.  All others come later in each of their bands, which
    bounds their scores; only queries whose results do not reach that bound are scored
    against everything.
    """
    s = list(scope)
    q_of, q_bands = _classes(asking, s, "q", "w", "qc")
    d_of, d_bands = _classes(stored, s, "d", "c", "dc")
    keys = _first_rows(d_of, [*s, "dc"], [F.asc("d")], keep).checkpoint()
    q_bands, d_bands = q_bands.checkpoint(), d_bands.checkpoint()
    keys = _contenders(keys, d_bands, keep, s).checkpoint()
    d_bands = d_bands.join(keys.select(*s, "dc").distinct(), [*s, "dc"], "left_semi").checkpoint()

    def best(pairs: DataFrame) -> DataFrame:
        scores = pairs.groupBy(*s, "qc", "dc").agg(F.sum(F.col("w") * F.col("c")).alias("score"))
        found = scores.join(keys, [*s, "dc"]).select(*s, "qc", "d", "score")
        return _first_rows(found, [*s, "qc"], [F.desc("score"), F.asc("d")], keep)

    first = keys.groupBy(*s, "dc").agg(F.min("d").alias("first"))
    place = F.row_number().over(Window.partitionBy(*s, "band").orderBy(F.desc("c"), F.asc("first")))
    listed = d_bands.join(first, [*s, "dc"]).withColumn("place", place).where(F.col("place") <= front_rows + 1).checkpoint()
    front = d_bands.join(listed.where(F.col("place") <= front_rows).select(*s, "dc").distinct(), [*s, "dc"], "left_semi")
    found = best(q_bands.join(front, [*s, "band"])).checkpoint()

    following = listed.where(F.col("place") > front_rows).select(*s, "band", F.col("c").alias("next_c"), F.col("first").alias("next_d"))
    bounds = q_bands.join(following, [*s, "band"]).groupBy(*s, "qc").agg(
        F.sum(F.col("w") * F.col("next_c")).alias("bound"), F.max("next_d").alias("next_d")
    )
    last = found.groupBy(*s, "qc").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct((-F.col("score")).alias("lost"), "d")).alias("last")
    )
    score = -F.col("last.lost")
    settled = (F.col("n") == keep) & (
        (score > F.col("bound")) | ((score == F.col("bound")) & (F.col("last.d") <= F.col("next_d")))
    )
    # Without any result yet, a query has no last one.
    unsettled = bounds.join(last, [*s, "qc"], "left").where(~F.coalesce(settled, F.lit(False))).select(*s, "qc").checkpoint()
    if not unsettled.isEmpty():
        left, right = split_hot_bands(q_bands.join(unsettled, [*s, "qc"], "left_semi"), d_bands, "dc", s, part_rows)
        found = found.join(unsettled, [*s, "qc"], "left_anti").unionByName(best(left.join(right, [*s, "band", "part"])))
    return q_of.join(found, [*s, "qc"]).select(*s, "q", "d", "score")


def _common_bands(idx: DataFrame, band: list[str], common_band: int) -> DataFrame:
    """Bands of more than ``common_band`` rows: most bands are ruled out by counting short hashes."""
    hashed = F.xxhash64(*band)
    frequent = idx.groupBy(hashed.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > common_band).select("_h").checkpoint()
    if frequent.count() <= BROADCAST_BANDS:
        frequent = F.broadcast(frequent)
    sizes = idx.withColumn("_h", hashed).join(frequent, "_h", "left_semi").groupBy(*band).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.where(F.col("_n") > common_band).select(*band)


def top_neighbors(
    qprof: DataFrame,
    flat: DataFrame,
    k: int,
    exclude_self: bool = True,
    scope: Sequence[str] = (),
    few_asked: bool = True,
    part_rows: int = BAND_PART,
    scored: Callable[[DataFrame, list[str]], DataFrame] = summed_scores,
    common_band: int = COMMON_BAND,
    front_rows: int = FRONT_ROWS,
) -> DataFrame:
    """Exact top-``k`` stored keys per query key.

    ``qprof`` is ``scope..., q, band, w`` (see ``query_profile``); ``flat`` is
    the flat index ``scope..., band, key, n``.  Candidates have score >= 1 and
    are ordered by score descending, then key ascending (code-point order for
    strings, numeric order for numbers).  With ``exclude_self`` a key is never
    its own neighbour.  Returns ``scope..., q, d, score, rank``.

    Bands of more than ``common_band`` stored keys are common.  Pass
    ``few_asked=False`` where every stored key is asked for; otherwise common bands
    that nobody asks for are left out first.  ``scored`` adds up the scores of
    candidates that share a rare band; pass ``sketched_scores`` for an approximate
    ranking in bounded memory for each key.
    """
    s = list(scope)
    ensure_checkpoint_dir(flat.sparkSession)
    keep = k + 1 if exclude_self else k
    band = [*s, "band"]
    idx = flat.select(*band, F.col("key").alias("d"), F.col("n").alias("c")).where("d IS NOT NULL")
    asking = qprof.where("q IS NOT NULL")
    common = _common_bands(idx, band, common_band).checkpoint()
    n_common = common.count()
    some_common = n_common > 0
    if n_common <= BROADCAST_BANDS:
        common = F.broadcast(common)

    rare = idx.join(common, band, "left_anti") if some_common else idx
    met = asking.join(rare, band)
    if exclude_self:
        met = met.where(F.col("q") != F.col("d"))
    cols = [*s, "q", "d", "w", "c"]
    pairs = met.select(*cols)
    if some_common:
        q_common = asking.join(common, band, "left_semi").checkpoint()
        d_common = idx.join(common, band, "left_semi")
        if few_asked:
            d_common = d_common.join(q_common.select(*band).distinct(), band, "left_semi")
        d_common = d_common.checkpoint()
        # Keys that meet in a rare band are scored by all their bands.  Summing their weights
        # reads the same columns as above, so that one shuffle of the index serves both.
        meeting = pairs.groupBy(*s, "q", "d").agg(F.sum(F.col("w") * F.col("c")).alias("_met")).where("_met > 0")
        more = meeting.drop("_met").join(q_common, [*s, "q"]).join(d_common, [*band, "d"])
        pairs = pairs.unionByName(more.select(*cols))
    found = scored(pairs.withColumnRenamed("d", "dc"), [*s, "q"]).select(*s, "q", F.col("dc").alias("d"), "score")
    if some_common:
        by_common = best_by_common_bands(q_common, d_common, keep, s, front_rows, part_rows)
        # A key found both ways has its whole score from the first.
        found = found.unionByName(by_common).groupBy(*s, "q", "d").agg(F.max("score").alias("score"))
    if exclude_self:
        found = found.where(F.col("q") != F.col("d"))
    place = F.row_number().over(Window.partitionBy(*s, "q").orderBy(F.desc("score"), F.asc("d"))).cast("int")
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select(*s, "q", "d", F.col("score").cast("bigint").alias("score"), "rank")


def neighbor_lists(keys: DataFrame, ranked: DataFrame, key_col: str = "key") -> DataFrame:
    """Nest ranked neighbours per key: ``key, neighbors, json``.

    ``keys`` lists the keys to report (each once); ``ranked`` is
    ``q, d, score, rank`` with at most ``k`` rows per key, so each list is
    bounded.  Keys without neighbours get an empty list.
    """
    lists = ranked.groupBy(F.col("q").alias(key_col)).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("d").alias("docKey"), "score"))).alias("_l")
    )
    nested = F.transform(
        F.coalesce(F.col("_l"), F.array().cast(lists.schema["_l"].dataType)),
        lambda e: F.struct(e["docKey"].cast("string").alias("docKey"), e["score"].cast("bigint").alias("score")),
    )
    out = keys.select(key_col).join(lists, key_col, "left").select(key_col, nested.alias("neighbors"))
    return out.withColumn("json", F.to_json("neighbors"))
