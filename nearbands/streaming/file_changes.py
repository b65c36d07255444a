"""A band index that follows the files of a store while they are written and deleted.

A write counts if it is newer than what the index holds of its path, whatever
the order of arrival; a write that arrives again is not newer.  Every batch adds
two small tables to the index folder: ``files`` with the signature of each path
that changed (null when it was deleted), and ``postings`` with the entries that
its new version adds and, as negative counts, those that its old version had.
The index is the sum of all postings.  After some batches the tables are merged
into a new base, from which later batches and readers go on, so neither the
number of tables read nor their size grows with the age of the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.functions.text import utf8_text
from nearbands.operators.index import merge_postings, posting_lists, postings
from nearbands.operators.signatures import sign_texts
from nearbands.plans.params import M, SERVED_BUILD, SERVED_N
from nearbands.plans.store import IndexStore, store_for
from nearbands.sources.tables import read_table
from nearbands.streaming.common import run_to_end, table_stream, write_batch

#: Batches whose tables are merged into a new base.
MERGE_EVERY = 20

FILES = "path string, written_at timestamp, min_hashes array<bigint>"
POSTINGS = "band string, key string, n bigint"


class FileIndex:
    """The stored index as it was before a batch, or as it is now."""

    def __init__(self, spark: SparkSession, base: str, before: int | None = None):
        self.spark, self.base, self.before = spark, base, before
        bases = [v for v in IndexStore(spark, f"{base}/merged").finished() if before is None or v.params["upto"] < before]
        self.merged = max(bases, key=lambda v: v.params["upto"], default=None)

    def _table(self, name: str, schema: str) -> DataFrame:
        """The merged rows of a table with those of all later batches."""
        last = self.merged.params["upto"] if self.merged else -1
        rows = self.spark.createDataFrame([], schema)
        if self.merged:
            rows = self.spark.read.schema(schema).parquet(f"{self.merged.path}/{name}")
        if self.before is None or self.before > last + 1:
            later = self.spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{self.base}/{name}").where(F.col("batch_id") > last)
            if self.before is not None:
                later = later.where(F.col("batch_id") < self.before)
            rows = rows.unionByName(later.drop("batch_id"))
        return rows

    def files(self) -> DataFrame:
        """The newest known version of every path, deleted ones included."""
        newest = F.max(F.struct("written_at", "min_hashes")).alias("newest")
        return self._table("files", FILES).groupBy("path").agg(newest).select("path", "newest.*")

    def postings(self) -> DataFrame:
        """Flat postings ``band, key, n`` of the files that exist."""
        return merge_postings(self._table("postings", POSTINGS)).where("n != 0")


def newer_versions(writes: DataFrame, known: DataFrame) -> DataFrame:
    """The last write of each path, where it is later than the known version; repeats stay."""
    last = writes.groupBy("path").agg(F.max("written_at").alias("written_at"))
    held = known.select("path", F.col("written_at").alias("held_at"))
    newer = last.join(held, "path", "left").where("held_at IS NULL OR written_at > held_at").drop("held_at")
    return writes.join(newer, ["path", "written_at"], "left_semi")


def start_following(spark: SparkSession, source: DataFrame, hash_params: DataFrame, base: str, trigger: dict,
                    merge_every: int = MERGE_EVERY):
    """Start the stream of ``path, written_at, content`` rows; null content means a deletion."""
    family = SERVED_BUILD.family(hash_params)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        index = FileIndex(s, base, batch_id)
        known = index.files()
        changed = newer_versions(batch, known).select(
            "path", "written_at", F.col("content").isNull().alias("deleted"), utf8_text("content").alias("text")
        )
        # A repeated write has the same identity, so its rows make one signature.
        signed = sign_texts(changed, "text", SERVED_BUILD.k, family, id_cols=["path", "written_at", "deleted"])
        versions = signed.select("path", "written_at", F.when(~F.col("deleted"), F.col("min_hashes")).alias("min_hashes"))
        write_batch(versions, f"{base}/files", batch_id)
        new = s.read.schema(FILES).parquet(f"{base}/files/batch_id={batch_id}")
        old = known.join(new.select("path"), "path", "left_semi")
        added = postings(new.where("min_hashes IS NOT NULL"), "path", "min_hashes", M, n=SERVED_N)
        removed = postings(old.where("min_hashes IS NOT NULL"), "path", "min_hashes", M, n=SERVED_N)
        delta = merge_postings(added.unionByName(removed.withColumn("n", -F.col("n")))).where("n != 0")
        write_batch(delta, f"{base}/postings", batch_id)
        if (batch_id + 1) % merge_every == 0:
            merge_batches(s, base, batch_id, SERVED_BUILD.record(family))

    return (
        source.select("path", "written_at", "content")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def merge_batches(spark: SparkSession, base: str, batch_id: int, params: dict) -> None:
    """Write everything up to a batch as a new base, sorted by band; readable once its parameters are written."""
    index, store = FileIndex(spark, base, batch_id + 1), IndexStore(spark, f"{base}/merged")
    version = store.begin()
    store.write_table(version, "files", index.files())
    store.write_table(version, "postings", index.postings(), sort_by="band")
    store.commit(version, params | {"upto": batch_id})


def stream_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the log of writes to its end; returns the index in list form, ``band, keys, n_entries``."""
    base = store_for(spark, "followed_files", folder).path
    run_to_end(start_following(
        spark, table_stream(spark, folder, "file_writes"), read_table(spark, folder, "hash_params"), base, {"availableNow": True}
    ))
    return posting_lists(FileIndex(spark, base).postings())
