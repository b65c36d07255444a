"""Jobs over the keyed-text corpus (``key, text, origin, loaded_at`` rows).

Keys compare exactly and are not unique: a key may carry several texts and a
row may be repeated.  Every row is signed on its own; rows are told apart by
their position in the source files, which stays the same when a task is
retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.functions.text import sha256_hex, tokens
from nearbands.operators.index import postings
from nearbands.operators.signatures import sign_texts
from nearbands.plans.growing_index import GrowingIndex, index_params, utc_day
from nearbands.plans.params import M, TABLE_BUILD, TABLE_N
from nearbands.plans.store import SORTED_PARTS, IndexStore, new_version_name, store_for
from nearbands.sources.tables import ROW_FILE, ROW_INDEX, read_table, spread, table_path

CORPUS = "keyed_texts"


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, CORPUS, with_row_id=True))


def sign_corpus_rows(rows: DataFrame, hash_params: DataFrame, carry=("key",)) -> DataFrame:
    """Sign every corpus row (k=3, demo_20); rows are identified by file position."""
    family = TABLE_BUILD.family(hash_params)
    return sign_texts(rows, "text", TABLE_BUILD.k, family, id_cols=[ROW_FILE, ROW_INDEX], carry_cols=list(carry))


def build_index_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sign every corpus row and store the signature table and band index.

    The signature table and the flat band index (all-maximum rows included)
    are written into a new index version whose parameters are written last;
    the result is read back from the stored signature table.
    """
    params = read_table(spark, folder, "hash_params")
    family = TABLE_BUILD.family(params)
    signed = sign_corpus_rows(_corpus(spark, folder), params).select("key", "min_hashes")
    store = store_for(spark, "table_index", folder)
    version = store.begin()
    store.write_table(version, "signatures", signed)
    written = spark.read.parquet(f"{version}/signatures")
    flat = postings(written, "key", "min_hashes", M, n=TABLE_N, parts=SORTED_PARTS)
    store.write_table(version, "postings", flat, sort_by="band", dealt=True)
    store.commit(version, TABLE_BUILD.record(family, source=table_path(folder, CORPUS)))
    return written


def duplicate_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Texts stored under at least two distinct keys, grouped by SHA-256."""
    rows = read_table(spark, folder, CORPUS).where(F.col("text").isNotNull())
    per_key = rows.groupBy(sha256_hex(F.col("text")).alias("content_key"), "key").agg(F.count(F.lit(1)).alias("n"))
    groups = per_key.groupBy("content_key").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_keys")
    )
    return groups.where(F.col("n_keys") >= 2)


def key_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carrying two or more distinct texts (null counting as one value).

    Texts are compared through their SHA-256, so only digests are shuffled.
    """
    rows = read_table(spark, folder, CORPUS)
    per_text = rows.groupBy("key", sha256_hex(F.col("text")).alias("_t")).agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")
    )
    per_key = per_text.groupBy("key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_texts"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.min("lo").alias("first_loaded"),
        F.max("hi").alias("last_loaded"),
    )
    return per_key.where(F.col("n_texts") >= 2)


def short_document_report(spark: SparkSession, folder: str, k: int = TABLE_BUILD.k) -> DataFrame:
    """Keys with rows that have no ``k``-word shingle (null text or fewer than ``k`` tokens)."""
    rows = read_table(spark, folder, CORPUS)
    short = F.col("text").isNull() | (F.size(tokens(F.col("text"))) < k)
    per_key = rows.groupBy("key").agg(
        F.count(F.when(short, 1)).cast("bigint").alias("n_short"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )
    return per_key.where(F.col("n_short") >= 1)


# -- incremental maintenance -------------------------------------------------------

def current_rows(rows: DataFrame) -> DataFrame:
    """Per key, the distinct texts among its rows with the latest ``loaded_at``.

    The latest time per key comes from an aggregation (partial per task), not
    from a window over the key, so a key holding a large share of the rows is
    never gathered in one task.
    """
    latest = rows.groupBy("key").agg(F.max("loaded_at").alias("loaded_at"))
    newest = rows.join(latest, ["key", "loaded_at"], "left_semi")
    return newest.select("key", "loaded_at", "text", sha256_hex(F.col("text")).alias("text_sha256")).dropDuplicates(
        ["key", "text_sha256"]
    )


def upsert_batch(store: IndexStore, batch: DataFrame, hash_params: DataFrame) -> DataFrame:
    """Merge a batch of corpus rows into the stored current-signature table.

    For every key in the stored table or the batch, the rows with the latest
    ``loaded_at`` win and each distinct text is kept once, so merging the same
    batch twice changes nothing.  Only the batch is signed, and texts are told
    apart by their digest, so none is stored.  The band index is rebuilt only for
    keys the batch touches; postings of other keys are carried over.  Writes a new
    index version and returns its signature table.
    """
    spark = batch.sparkSession
    family = TABLE_BUILD.family(hash_params)
    columns = ["key", "text_sha256", "loaded_at", "min_hashes"]
    version = store.begin()
    incoming = sign_texts(
        current_rows(batch), "text", TABLE_BUILD.k, family, id_cols=["key", "text_sha256"], carry_cols=["loaded_at"]
    )
    store.write_table(version, "incoming", incoming.select(*columns))
    fresh = spark.read.parquet(f"{version}/incoming")
    touched = fresh.select("key").distinct()
    previous = store.latest()
    if previous is None:
        signatures, old_postings = fresh, None
    else:
        old = store.table("signatures", previous).select(*columns)
        rivals = old.join(touched, "key", "left_semi").unionByName(fresh)
        latest = rivals.groupBy("key").agg(F.max("loaded_at").alias("loaded_at"))
        fresh = rivals.join(latest, ["key", "loaded_at"], "left_semi").dropDuplicates(["key", "text_sha256"])
        signatures = old.join(touched, "key", "left_anti").unionByName(fresh)
        old_postings = store.table("postings", previous).join(touched, "key", "left_anti")
    store.write_table(version, "signatures", signatures)
    written = spark.read.parquet(f"{version}/signatures")
    flat = postings(written.join(touched, "key", "left_semi"), "key", "min_hashes", M, n=TABLE_N)
    if old_postings is not None:
        flat = old_postings.unionByName(flat)
    store.write_table(version, "postings", flat, sort_by="band")
    store.commit(version, TABLE_BUILD.record(family))
    return written


def upsert_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """One current signature per key and distinct latest text: ``key, text_sha256, min_hashes``."""
    store = store_for(spark, "upserted_signatures", folder)
    merged = upsert_batch(store, read_table(spark, folder, CORPUS), read_table(spark, folder, "hash_params"))
    return merged.select("key", "text_sha256", "min_hashes")


def _grown_index(spark: SparkSession, folder: str, kind: str) -> GrowingIndex:
    """An index of its own, filled from the corpus day by day."""
    params = read_table(spark, folder, "hash_params")
    index = GrowingIndex(spark, f"{store_for(spark, kind, folder).path}/{new_version_name()}", index_params(params))
    dated = _corpus(spark, folder).withColumn("day", utc_day("loaded_at"))
    signed = sign_corpus_rows(dated, params, carry=("key", "day"))
    index.append(signed.select(F.col("day").cast("string").alias("append"), "day", "key", "min_hashes"))
    return index


def append_to_index(spark: SparkSession, folder: str) -> DataFrame:
    """Grow an empty index by one day of the corpus after the other; returns it in list form."""
    return _grown_index(spark, folder, "daily_index").lists()


def maintain_index_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What each version of an index held that grows by a day at a time, is merged and cleared of old versions."""
    return _grown_index(spark, folder, "maintained_index").history().withColumnRenamed("day", "version_date")
