"""Replay of past builds and searches against the files as they stood at the time.

The log of writes gives every version of a file a span of time in which it was
current.  A build read the versions current when it was received.  Which build
answered a search follows from the number of its files alone, so only files that
an answering build names are signed, each version once, however many builds read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbands.functions.hashing import HashFamily
from nearbands.plans.build import answers_of_builds
from nearbands.plans.common import quarantine
from nearbands.plans.params import SERVED_BUILD
from nearbands.plans.store import store_for
from nearbands.sources.files import match_patterns
from nearbands.sources.requests import ACCEPTED, search_bodies
from nearbands.sources.tables import read_table

ANSWERS = "array<struct<key: string, neighbors: array<struct<docKey: string, score: bigint>>>>"


def file_spans(writes: DataFrame) -> DataFrame:
    """``path, written_at, until`` of every version in which a file existed.

    A version is current from ``written_at`` up to, but not including,
    ``until``; null if nothing followed.  Deletions end a span and start none.
    """
    versions = writes.groupBy("path", "written_at").agg(F.first(F.col("content").isNull()).alias("deleted"))
    following = F.lead("written_at").over(Window.partitionBy("path").orderBy("written_at"))
    return versions.withColumn("until", following).where(~F.col("deleted")).drop("deleted")


def matches_at_the_time(entries: DataFrame, spans: DataFrame) -> DataFrame:
    """Manifest entries with each file that they matched when received, and its version.

    An entry without a match stays, with null ``path`` and ``written_at``.
    """
    named = match_patterns(entries, spans.select("path").distinct())
    current = entries.join(named, "document_path").join(spans, "path").where(
        (F.col("written_at") <= F.col("received_at")) & (F.col("until").isNull() | (F.col("received_at") < F.col("until")))
    )
    return entries.join(
        current.select("request_id", "position", "path", "written_at"), ["request_id", "position"], "left"
    )


def replay_searches(builds: DataFrame, writes: DataFrame, searches: DataFrame, family: HashFamily, write) -> DataFrame:
    """What every search request was answered: ``request_id, build_id, answers``.

    ``builds`` and ``searches`` are request tables (``request_id, received_at,
    body``), ``writes`` the log ``path, written_at, content``.  ``write(name,
    df)`` stores an intermediate table and returns it as read back.

    The answering build is the latest accepted one with a file at or before the
    search.  ``answers`` has one element for each requested key found in it, by
    key; it is null when the search was rejected or no build was live.
    """
    asked = write("searches", search_bodies(searches))
    versions = writes.join(file_spans(writes), ["path", "written_at"])
    assigned, wanted, found, ranked = answers_of_builds(builds, versions, asked, family, write)
    lists = ranked.groupBy("build_id", F.col("q").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("d").alias("docKey"), "score"))).alias("ranked")
    )
    neighbors = F.transform(F.coalesce("ranked", F.array()), lambda r: F.struct(r["docKey"].alias("docKey"), r["score"].alias("score")))
    answered = found.join(lists, ["build_id", "key"], "left").select(
        "build_id", "key", neighbors.alias("neighbors")
    )
    per_request = wanted.join(answered, ["build_id", "key"]).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("key", "neighbors"))).alias("answers")
    )
    answers = F.when((F.col("status") == ACCEPTED) & F.col("build_id").isNotNull(),
                     F.coalesce("answers", F.array().cast(ANSWERS)))
    return asked.select("request_id", "status").join(assigned, "request_id", "left").join(
        per_request, "request_id", "left"
    ).select("request_id", "build_id", answers.cast(ANSWERS).alias("answers"))


def search_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The answer that every search request of the folder got, with the build that gave it."""
    family = SERVED_BUILD.family(read_table(spark, folder, "hash_params"))
    store = store_for(spark, "replayed_history", folder)
    version = store.begin()

    def write(name: str, df: DataFrame) -> DataFrame:
        store.write_table(version, name, df)
        return spark.read.schema(df.schema).parquet(f"{version}/{name}")

    builds, writes, searches = (read_table(spark, folder, t) for t in ("build_requests", "file_writes", "search_requests"))
    answers = write("answers", replay_searches(builds, writes, searches, family, write))
    store.commit(version, SERVED_BUILD.record(family))
    rejected = spark.read.parquet(f"{version}/status").where(F.col("status") != ACCEPTED)
    quarantine(spark, "replayed_build_requests", rejected)
    return answers
