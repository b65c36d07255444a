"""Which files were ever indexed, whether they are still served, and how far they have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.functions.text import utf8_text
from nearbands.operators.manifests import accepted_rows, request_status
from nearbands.operators.signatures import hashed_shingle_sets
from nearbands.plans.history import file_spans, matches_at_the_time
from nearbands.plans.params import SERVED_BUILD
from nearbands.plans.store import store_for
from nearbands.sources.requests import build_bodies, manifest_entries
from nearbands.sources.tables import read_table

VERSION = ["path", "written_at"]


def version_similarity(writes: DataFrame, pairs: DataFrame, k: int = SERVED_BUILD.k) -> DataFrame:
    """``path, written_at, last_at, jaccard`` of the shingle sets of two versions of each path; 1 if both are empty."""
    sides = pairs.select("path", "written_at", "last_at", F.explode(F.array("written_at", "last_at")).alias("version"))
    wanted = sides.select("path", F.col("version").alias("written_at")).distinct()
    texts = writes.join(wanted, VERSION, "left_semi").select(*VERSION, utf8_text("content").alias("text"))
    sets = hashed_shingle_sets(texts, VERSION, "text", k).withColumnRenamed("written_at", "version")
    pair = ["path", "written_at", "last_at"]
    shared = sides.join(sets, ["path", "version"]).groupBy(*pair, "shingle_hash").agg(F.count(F.lit(1)).alias("n"))
    found = shared.groupBy(*pair).agg((F.count(F.when(F.col("n") == 2, 1)) / F.count(F.lit(1))).alias("jaccard"))
    return pairs.join(found, pair, "left").select(*pair, F.coalesce("jaccard", F.lit(1.0)).alias("jaccard"))


def indexed_files(builds: DataFrame, writes: DataFrame, write) -> DataFrame:
    """One row for each key and path that an accepted build indexed.

    ``builds`` holds ``request_id, received_at, body``, ``writes`` the log
    ``path, written_at, content`` with null content for a deletion; repeated
    rows change nothing.  Returns ``key, path, build_id, served, state,
    jaccard``: the last build that indexed the file, whether that one is live,
    whether the file is now ``same``, ``changed`` or ``deleted``, and how alike
    the text that the build read and the present one are (null if deleted).
    ``write(name, df)`` stores an intermediate table and returns it as read back.
    """
    classified = build_bodies(builds)
    matched = write("matched", matches_at_the_time(manifest_entries(classified), file_spans(writes)))
    accepted = matched.join(
        accepted_rows(request_status(classified, matched), matched).select("request_id").distinct(), "request_id", "left_semi"
    ).where("path IS NOT NULL")
    build = F.struct("received_at", F.col("request_id").alias("build_id"), "written_at")
    last = write("last", accepted.groupBy("key", "path").agg(F.max(build).alias("b")).select("key", "path", "b.*"))
    # The live build is the last one of all its files.
    live = last.agg(F.max(F.struct("received_at", "build_id")).alias("live")).select("live.build_id").withColumn("served", F.lit(True))

    contents = writes.select(*VERSION, F.sha2("content", 256).alias("digest")).distinct()
    present = contents.groupBy("path").agg(F.max(F.struct("written_at", "digest")).alias("p"))
    read = last.select(*VERSION).distinct().join(contents, VERSION).join(present, "path")
    state = F.when(F.col("p.digest").isNull(), "deleted").when(F.col("p.digest") == F.col("digest"), "same").otherwise("changed")
    states = write("states", read.select(*VERSION, F.col("p.written_at").alias("last_at"), state.alias("state")))
    changed = version_similarity(writes, states.where("state = 'changed'").drop("state")).drop("last_at")
    alike = F.when(F.col("state") == "same", F.lit(1.0)).otherwise(F.col("jaccard"))
    return (
        last.join(states, VERSION).join(changed, VERSION, "left").join(F.broadcast(live), "build_id", "left")
        .select("key", "path", "build_id", F.coalesce("served", F.lit(False)).alias("served"), "state", alike.alias("jaccard"))
    )


def audit_indexed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file that build requests of the folder ever had indexed, with what became of it."""
    store = store_for(spark, "indexed_files", folder)
    builds, writes = (read_table(spark, folder, t) for t in ("build_requests", "file_writes"))
    return indexed_files(builds, writes, store.stage(store.begin()))
