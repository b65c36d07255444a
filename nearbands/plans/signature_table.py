"""Jobs over a stored signature table (``key, min_hashes`` rows).

The table may repeat keys and rows; every row counts.  Its flat band index
(``band, key, n``) is built once per input and kept in the index store, and
every search reads that stored index.  Bands that only one key has lie in files
of their own, which searches for neighbours leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearbands.operators.index import (
    cap_postings,
    hot_bands,
    index_profile,
    linked_postings,
    posting_lists,
    sliding_bands,
)
from nearbands.operators.search import (
    collision_scores,
    neighbor_lists,
    query_profile,
    split_hot_bands,
    stored_profiles,
    top_neighbors,
)
from nearbands.operators.sketched_scores import sketched_scores
from nearbands.plans.common import quarantine, report
from nearbands.plans.params import APPROX_K, BAND_CAP, HOT_BANDS, M, TOP_K, STORED_N
from nearbands.plans.store import IndexVersion, ensure_checkpoint_dir, store_for
from nearbands.sources.requests import ACCEPTED, requested_keys, search_bodies
from nearbands.sources.tables import files_fingerprint, read_table, table_path

SIGNATURES = "minhash_rows"
#: Columns of the stored index; the last one names the folder that a row lies in.
INDEX_COLUMNS = "band string, key string, n bigint, n_rows bigint, n_entries bigint, linked boolean"


def signature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SIGNATURES).select("key", "min_hashes")


def stored_index_version(spark: SparkSession, folder: str, rebuild: bool = False):
    """The stored index of the signature table, built on first use.

    A stored version is reused only when it was built from the same files,
    told by name, size and time of last change, so an appended or replaced
    table is indexed again.
    """
    store = store_for(spark, "signature_index", folder)
    rows = signature_rows(spark, folder)
    source = {"table": table_path(folder, SIGNATURES), "files": files_fingerprint(spark, folder, SIGNATURES)}
    current = None if rebuild else store.latest()
    if current is None or current.params.get("source") != source or current.params.get("columns") != INDEX_COLUMNS:
        version = store.begin()
        store.write_table(version, "signatures", rows)
        flat = linked_postings(rows, "key", "min_hashes", M, n=STORED_N)
        store.write_table(version, "postings", flat, sort_by="band", partition_by=["linked"], dealt=True)
        current = store.commit(version, {"m": M, "source": source, "columns": INDEX_COLUMNS})
    return store, current


def _postings_of(spark: SparkSession, version: IndexVersion) -> DataFrame:
    return spark.read.schema(INDEX_COLUMNS).parquet(f"{version.path}/postings")


def stored_index(spark: SparkSession, folder: str, rebuild: bool = False) -> DataFrame:
    """Flat postings of the signature table, built on first use and then read back."""
    _, version = stored_index_version(spark, folder, rebuild)
    return _postings_of(spark, version)


def linked_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index without bands that only one key has: all that a search for other keys needs."""
    return stored_index(spark, folder).where("linked")


def sliding_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's bands with their offsets: ``key, offset, band``."""
    return sliding_bands(signature_rows(spark, folder), ["key"], "min_hashes", M, n=STORED_N)


def band_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The inverted index in list form: ``band, keys, n_entries``.

    The index is written (replacing the previous version) and the list form is
    derived from the stored flat postings.
    """
    return posting_lists(stored_index(spark, folder, rebuild=True))


def capped_band_index(spark: SparkSession, folder: str, cap: int = BAND_CAP) -> DataFrame:
    """The list-form index without bands of more than ``cap`` entries.

    Dropped bands are reported with their entry counts and stored beside the
    capped index, whose parameters record the cap.
    """
    rows = signature_rows(spark, folder)
    kept, dropped = cap_postings(stored_index(spark, folder), cap)
    store = store_for(spark, "capped_signature_index", folder)
    folder_of_version = store.begin()
    store.write_table(folder_of_version, "signatures", rows)
    # Whole bands are left out, so the others still lie as they were stored.
    store.write_table(folder_of_version, "postings", kept, sort_by="band", partition_by=["linked"], dealt=True)
    store.write_table(folder_of_version, "dropped_bands", dropped)
    version = store.commit(folder_of_version, {"m": M, "cap": cap, "source": {"table": table_path(folder, SIGNATURES)}})
    report(spark, "dropped_bands", store.table("dropped_bands", version))
    return posting_lists(_postings_of(spark, version))


def band_index_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary: rows, keys, entries, bands, longest list, singletons, all-maximum rows."""
    return index_profile(signature_rows(spark, folder), "key", "min_hashes", M, n=STORED_N)


def hot_band_report(spark: SparkSession, folder: str, top: int = HOT_BANDS) -> DataFrame:
    """The ``top`` bands with the longest posting lists."""
    return hot_bands(stored_index(spark, folder), top)


def identical_signature_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Signatures stored under at least two distinct keys: ``min_hashes, keys, n_rows``."""
    per_key = signature_rows(spark, folder).groupBy("min_hashes", "key").agg(F.count(F.lit(1)).alias("n"))
    groups = per_key.groupBy("min_hashes").agg(
        F.sort_array(F.collect_list("key")).alias("keys"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("_n_keys"),
    )
    return groups.where(F.col("_n_keys") >= 2).select("min_hashes", "keys", "n_rows")


def rank_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top-10 neighbours of every stored key: ``key, neighbor, score, rank``."""
    flat = linked_index(spark, folder)
    ranked = top_neighbors(stored_profiles(flat), flat, TOP_K, few_asked=False)
    return ranked.select(F.col("q").alias("key"), F.col("d").alias("neighbor"), "score", "rank")


def neighbor_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    """One nested ranked list per stored key, with its JSON rendering."""
    flat = linked_index(spark, folder)
    ranked = top_neighbors(stored_profiles(flat), flat, TOP_K, few_asked=False)
    keys = signature_rows(spark, folder).select("key").distinct()
    return neighbor_lists(keys, ranked)


def _approximate_candidates(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """About the ``APPROX_K`` best candidates of stored keys, each key itself included: ``q, d, score, rank``.

    Scores of other keys are sketched; that of the key itself is exact.
    """
    flat = linked_index(spark, folder)
    others = top_neighbors(stored_profiles(flat, keys), flat, APPROX_K, few_asked=keys is not None, scored=sketched_scores)
    own = stored_index(spark, folder).groupBy("key").agg(F.sum(F.col("n") * F.col("n_rows")).alias("score"))
    if keys is not None:
        own = own.join(keys.select("key").distinct(), "key", "left_semi")
    found = others.select("q", "d", "score").unionByName(own.select(F.col("key").alias("q"), F.col("key").alias("d"), "score"))
    place = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), F.asc("d"))).cast("int")
    return found.withColumn("rank", place).where(F.col("rank") <= APPROX_K)


def approx_top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """About the 11 most frequent band-collision candidates of every key, itself included.

    Counts come from a sketch of bounded size for each key.  They are exact for keys
    with few candidates and otherwise off by at most 0.35 % of the key's total.
    """
    ranked = _approximate_candidates(spark, folder)
    return ranked.select(F.col("q").alias("key"), F.col("d").alias("candidate"), F.col("score").alias("count"))


# -- searches driven by request bodies -----------------------------------------

def _classified_searches(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    # Parsing costs more than anything else that is done with a request, so it is done once.
    classified = search_bodies(read_table(spark, folder, "search_requests")).checkpoint()
    quarantine(
        spark,
        "search_requests",
        classified.where(F.col("status") != ACCEPTED).select("request_id", "received_at", "status", "body"),
    )
    return classified


def search_request_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys of each accepted search body and whether they are stored."""
    keys = requested_keys(_classified_searches(spark, folder))
    counts = signature_rows(spark, folder).groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"))
    return keys.join(counts, "key", "left").select(
        "request_id",
        "key",
        F.col("n_rows").isNotNull().alias("known"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "first_pos",
    )


def query_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Band sets of the requested keys: ``key, band, n_rows``."""
    keys = requested_keys(_classified_searches(spark, folder))
    # A key with very many rows is dealt to several tasks, like a band with very many keys.
    asked, rows = split_hot_bands(
        keys.select(F.col("key").alias("band")).distinct(),
        signature_rows(spark, folder).withColumnRenamed("key", "band"), "min_hashes",
    )
    qrows = rows.join(asked, ["band", "part"], "left_semi")
    return query_profile(qrows, "band", "min_hashes", M, n=STORED_N).select(
        F.col("q").alias("key"), "band", F.col("w").alias("n_rows")
    )


def collision_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of every requested key with its collision count."""
    keys = requested_keys(_classified_searches(spark, folder))
    flat = linked_index(spark, folder)
    scores = collision_scores(stored_profiles(flat, keys), flat)
    return scores.select(F.col("q").alias("key"), F.col("d").alias("neighbor"), F.col("score").cast("bigint"))


def _per_request(keys: DataFrame, ranked: DataFrame) -> DataFrame:
    return keys.select("request_id", "key").join(ranked.withColumnRenamed("q", "key"), "key").select(
        "request_id", "key", F.col("d").alias("neighbor"), "score", "rank"
    )


def find_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 neighbours of each requested key of each accepted request.

    Each distinct requested key is searched once against the stored index and
    the answers are joined back to the requests that asked for it.
    """
    keys = requested_keys(_classified_searches(spark, folder))
    flat = linked_index(spark, folder)
    ranked = top_neighbors(stored_profiles(flat, keys), flat, TOP_K)
    return _per_request(keys, ranked)


def find_neighbors_capped(spark: SparkSession, folder: str, cap: int = BAND_CAP) -> DataFrame:
    """``find_neighbors`` over the index without bands of more than ``cap`` entries."""
    keys = requested_keys(_classified_searches(spark, folder))
    _, dropped = cap_postings(stored_index(spark, folder), cap)
    report(spark, "search_dropped_bands", dropped)
    kept, _ = cap_postings(linked_index(spark, folder), cap)
    ranked = top_neighbors(stored_profiles(kept, keys), kept, TOP_K)
    return _per_request(keys, ranked)


def approx_find_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 11 most frequent candidates per requested key, the key itself then removed.

    Scores are sketched as in ``approx_top_candidates``.
    """
    keys = requested_keys(_classified_searches(spark, folder))
    top = _approximate_candidates(spark, folder, keys).where(F.col("q") != F.col("d"))
    reranked = top.withColumn(
        "rank", F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), F.asc("d"))).cast("int")
    )
    return _per_request(keys, reranked)


def local_search_response(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON object per accepted request: each known requested key to its ranked list."""
    classified = _classified_searches(spark, folder)
    keys = requested_keys(classified)
    rows = signature_rows(spark, folder)
    known = keys.join(rows.select("key").distinct(), "key", "left_semi")
    distinct_known = known.select("key").distinct()
    flat = linked_index(spark, folder)
    ranked = top_neighbors(stored_profiles(flat, keys), flat, TOP_K)
    lists = neighbor_lists(distinct_known, ranked)
    per_request = known.join(lists, "key").groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "neighbors"))).alias("_m")
    )
    accepted = classified.where(F.col("status") == ACCEPTED).select("request_id")
    empty = F.create_map().cast(per_request.schema["_m"].dataType)
    return accepted.join(per_request, "request_id", "left").select(
        "request_id", F.to_json(F.coalesce(F.col("_m"), empty)).alias("response")
    )
