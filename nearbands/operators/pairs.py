"""Candidate pairs, pair similarity and connected components.

Candidate pairs are documents that share at least one band.  They come from a
self-join of the distinct ``(band, doc)`` table on ``band``; each pair is kept
once with ``doc_a < doc_b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbands.functions.bands import band_array
from nearbands.operators.search import split_hot_bands
from nearbands.plans.store import ensure_checkpoint_dir


def class_pairs(classes: DataFrame, m: int, n: int | None = None, min_ratio: float | None = None) -> DataFrame:
    """Pairs of distinct classes ``ca < cb`` whose signatures share a band.

    ``classes`` has one row per class: ``cls`` (any orderable key) and
    ``sig``.  The self-join on band runs over classes, not documents, so a
    group of identical documents enters it once.  With ``min_ratio``, pairs whose
    ``size`` differs by more than that are left out.
    """
    size = F.lit(1) if min_ratio is None else F.col("size")
    bands = classes.select("cls", size.alias("size"), F.explode(F.array_distinct(band_array(F.col("sig"), m, n))).alias("band"))
    left, right = split_hot_bands(
        bands.select("band", F.col("cls").alias("ca"), F.col("size").alias("na")),
        bands.select("band", F.col("cls").alias("cb"), F.col("size").alias("nb")), "cb",
    )
    alike = F.least("na", "nb") >= F.lit(min_ratio or 0) * F.greatest("na", "nb")
    return left.join(right, ["band", "part"]).where((F.col("ca") < F.col("cb")) & alike).select("ca", "cb").distinct()


def expand_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Turn class pairs ``ca, cb, ...`` into document pairs ``doc_a < doc_b, ...``.

    ``members`` is ``cls, doc``.  Adds ``swapped``: true when the document of
    ``cb`` is the smaller one, so direction-dependent values can be picked.
    """
    a = members.select(F.col("cls").alias("ca"), F.col("doc").alias("x"))
    b = members.select(F.col("cls").alias("cb"), F.col("doc").alias("y"))
    joined = pairs.join(a, "ca").join(b, "cb")
    return joined.select(
        "*",
        F.least("x", "y").alias("doc_a"),
        F.greatest("x", "y").alias("doc_b"),
        (F.col("y") < F.col("x")).alias("swapped"),
    ).drop("x", "y")


def within_class_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``doc_a < doc_b, cls`` of documents in the same class."""
    a = members.select("cls", F.col("doc").alias("doc_a"))
    b = members.select("cls", F.col("doc").alias("doc_b"))
    return a.join(b, "cls").where(F.col("doc_a") < F.col("doc_b"))


def band_sharing_pairs(sigs: DataFrame, id_col: str, sig_col: str, m: int, n: int | None = None) -> DataFrame:
    """Distinct pairs ``doc_a < doc_b`` that share a band (at any offsets).

    Documents with identical signatures form one class (the class key is the
    signature itself); candidate classes are found by the band self-join over
    classes and only then expanded into document pairs, so identical copies
    never enter the self-join more than once.  Returns ``doc_a, doc_b, sa, sb``
    with the two signatures.
    """
    docs = sigs.select(F.col(id_col).alias("doc"), F.col(sig_col).alias("cls")).where(F.size("cls") >= m)
    classes = docs.select("cls").distinct().withColumn("sig", F.col("cls"))
    across = expand_pairs(class_pairs(classes, m, n), docs).select(
        "doc_a", "doc_b", F.col("ca").alias("sa"), F.col("cb").alias("sb")
    )
    within = within_class_pairs(docs).select("doc_a", "doc_b", F.col("cls").alias("sa"), F.col("cls").alias("sb"))
    return across.unionByName(within)


def value_set_jaccard(a: F.Column, b: F.Column) -> F.Column:
    """Jaccard similarity of two arrays taken as sets of values."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return (inter / union).cast("double")


def offsets_in(bands_b: F.Column, bands_a: F.Column) -> F.Column:
    """Number of offsets whose band of ``bands_b`` is among ``bands_a``."""
    return F.size(F.filter(bands_b, lambda x: F.array_contains(bands_a, x))).cast("bigint")


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as ``u < v``, without loops or repeats."""
    return (
        df.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Each node links its larger neighbours to the smallest node of its closed neighbourhood.
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    mins = both.groupBy("x").agg(F.min("y").alias("my"))
    linked = both.join(mins, "x").where(F.col("y") > F.col("x"))
    return _canonical(linked.select("y", F.least("x", "my").alias("m")), "y", "m")


def _small_star(e: DataFrame) -> DataFrame:
    # Each node links itself and its smaller neighbours to the smallest of them.
    down = e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    mins = down.groupBy("x").agg(F.min("y").alias("m"))
    linked = down.join(mins, "x").select("y", "m").unionByName(mins.select(F.col("x").alias("y"), "m"))
    return _canonical(linked, "y", "m")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node on an edge with the smallest node of its component.

    Alternating *large-star* and *small-star* rounds (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) turn each component
    into a star around its smallest node in O(log^2 n) rounds.  Each round is a
    few joins and aggregations over the edge list, and its result is
    checkpointed to the session's reliable checkpoint folder so lineage stays
    short and a lost executor costs one round.  Returns ``node, component``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _canonical(edges, src, dst).checkpoint()
    size = e.count()
    while True:
        nxt = _small_star(_large_star(e)).checkpoint()
        nxt_size = nxt.count()
        if nxt_size == size and nxt.subtract(e).isEmpty():
            e = nxt
            break
        e, size = nxt, nxt_size
    # At convergence every component is a star whose centre is its smallest node.
    return e.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    ).groupBy("node").agg(F.min("component").alias("component"))
