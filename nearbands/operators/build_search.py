"""Search in many builds that name their files by path or pattern, without listing the files of each build.

A pattern that a thousand builds use matches much the same files every time.
The score of two keys of a build is the sum of the scores of the paths and
patterns under these keys.  So each pair of paths is scored once, from an index
of the files, and the builds only add up.

Files may change.  A *version* of a file is current from ``written_at`` up to,
but not including, ``until`` (null if nothing followed).  What a pattern holds at
some time is a running total over the versions that began and ended before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearbands.functions.paths import has_wildcard
from nearbands.operators.index import linked_postings
from nearbands.operators.search import top_neighbors


def version_changes(versions: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """``by..., at, values...``: what each version adds when it is written and takes away when it ends."""
    ends = F.array(F.struct(F.col("written_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    changes = versions.select(*by, *values, F.explode(ends).alias("_e")).where("_e.at IS NOT NULL")
    return changes.select(*by, F.col("_e.at").alias("at"), *[(F.col(v) * F.col("_e.sign")).alias(v) for v in values])


def totals_at(asked: DataFrame, changes: DataFrame, by: list[str], values: list[str]) -> DataFrame:
    """``asked`` with the sums of ``values`` over the changes of the same ``by`` up to its time ``at``."""
    both = changes.select(*by, "at", *values, F.lit(False).alias("_asked")).unionByName(
        asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*by).orderBy("at", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumns({v: F.coalesce(F.sum(v).over(so_far), F.lit(0)) for v in values}).where("_asked").drop("_asked")


def count_files(entries: DataFrame, matches: DataFrame, spans: DataFrame) -> DataFrame:
    """``entries`` with ``n_matched``, the files that their ``document_path`` matched at the time ``at``."""
    held = matches.join(spans, "path").withColumn("n_matched", F.lit(1))
    return totals_at(entries, version_changes(held, ["document_path"], ["n_matched"]), ["document_path"], ["n_matched"])


def _scores_of_single_files(pairs: DataFrame, index: DataFrame, changes: DataFrame) -> DataFrame:
    """Score pairs of which one side is an exact path: its few bands are looked up in the other side."""
    x_single = ~has_wildcard(F.col("x"))
    sides = pairs.withColumns({"path": F.when(x_single, F.col("x")).otherwise(F.col("y")),
                               "document_path": F.when(x_single, F.col("y")).otherwise(F.col("x"))})
    bands = sides.join(index, "path").where("written_at <= at AND (until IS NULL OR at < until)").select(
        "at", "x", "y", "document_path", "band", F.when(x_single, F.col("w")).otherwise(F.col("c")).alias("own")
    )
    met = totals_at(bands, changes, ["document_path", "band"], ["w", "c"])
    other = F.when(x_single, F.col("c")).otherwise(F.col("w"))
    return met.groupBy("at", "x", "y").agg(F.sum(F.col("own") * other).alias("score"))


def _scores_of_patterns(pairs: DataFrame, changes: DataFrame) -> DataFrame:
    """Score pairs of patterns: the running total of what each change of a common band adds."""
    held = changes.select("document_path", "band").distinct()
    common = held.withColumnRenamed("document_path", "x").join(pairs.select("x", "y").distinct(), "x").join(
        held.withColumnRenamed("document_path", "y"), ["y", "band"])
    none = F.lit(0).cast("bigint")
    steps = common.join(changes.select(F.col("document_path").alias("x"), "band", "at", "w", none.alias("c")), ["x", "band"]).unionByName(
        common.join(changes.select(F.col("document_path").alias("y"), "band", "at", none.alias("w"), "c"), ["y", "band"])
    ).groupBy("x", "y", "band", "at").agg(F.sum("w").alias("w"), F.sum("c").alias("c"))
    so_far = Window.partitionBy("x", "y", "band").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.withColumns({"all_w": F.sum("w").over(so_far), "all_c": F.sum("c").over(so_far)})
    added = F.col("all_w") * F.col("all_c") - (F.col("all_w") - F.col("w")) * (F.col("all_c") - F.col("c"))
    return totals_at(pairs, sums.groupBy("x", "y", "at").agg(F.sum(added).alias("score")), ["x", "y"], ["score"])


def neighbors_in_builds(
    entries: DataFrame, searched: DataFrame, matches: DataFrame, versions: DataFrame, k: int, m: int, n: int, write
) -> DataFrame:
    """The ``k`` best neighbours of searched keys within their build: ``build_id, q, d, score, rank``.

    ``entries`` holds ``build_id, at, key, document_path`` for each manifest entry, ``at`` being the
    time at which it sees the files; ``searched`` distinct ``build_id, key``; ``matches`` the files of
    each path or pattern, ``document_path, path``; ``versions`` is ``path, written_at, until, min_hashes``.
    Scores and ranks are those of ``top_neighbors`` over one row for each entry and file.
    ``write(name, df)`` stores an intermediate table and returns it as read back.

    Every searched entry is paired with the other entries of its manifest, which one request body bounds.
    """
    stored = write("build_paths", entries.groupBy("build_id", "at", "key", "document_path").agg(F.count(F.lit(1)).alias("n")))
    asking = stored.join(searched, ["build_id", "key"], "left_semi").select(
        "build_id", "at", F.col("key").alias("q"), F.col("document_path").alias("x"), F.col("n").alias("times"))
    others = stored.select("build_id", F.col("key").alias("d"), F.col("document_path").alias("y"))
    met = write("path_pairs", asking.join(others, "build_id").where("q != d").drop("d").distinct())
    pairs = met.select("at", "x", "y").distinct()

    version = F.struct("path", "written_at", "until")
    flat = linked_postings(versions.select(version.alias("version"), "min_hashes"), "version", "min_hashes", m, n)
    index = write("postings", flat.select("key.*", "band", F.col("n").alias("c"), F.col("n_rows").alias("w")))
    changes = version_changes(matches.join(index, "path"), ["document_path", "band"], ["w", "c"])
    patterns = has_wildcard(F.col("x")) & has_wildcard(F.col("y"))
    of_patterns = changes.where(has_wildcard(F.col("document_path")))
    scores = _scores_of_single_files(pairs.where(~patterns), index, changes).unionByName(
        _scores_of_patterns(pairs.where(patterns), of_patterns)).where("score > 0")

    # To rank keys, the paths of a build take the place of bands.
    profile = met.join(scores, ["at", "x", "y"]).groupBy("build_id", "q", F.col("y").alias("band")).agg(
        F.sum(F.col("times") * F.col("score")).alias("w"))
    flat = stored.select("build_id", F.col("document_path").alias("band"), "key", "n")
    return top_neighbors(write("profile", profile), flat, k, scope=["build_id"])
