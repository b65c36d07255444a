"""One index of all files that clients ever registered, read from a file store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbands.functions.hashing import HashFamily
from nearbands.functions.text import utf8_text
from nearbands.operators.index import postings
from nearbands.operators.manifests import accepted_rows, entry_matches, request_status
from nearbands.operators.signatures import sign_texts
from nearbands.plans.params import M, SERVED_BUILD, SERVED_N
from nearbands.plans.store import SORTED_PARTS, IndexStore, ensure_checkpoint_dir
from nearbands.sources.file_store import list_files, read_contents
from nearbands.sources.requests import ACCEPTED, build_bodies, manifest_entries


def rebuild_index(requests: DataFrame, root: str, family: HashFamily, store: IndexStore) -> DataFrame:
    """Index every key and file that an accepted build request names or matches, each pair once.

    ``requests`` are build requests, ``root`` the folder that their paths start
    from.  Only the files named are read, each once.  Writes a new index version
    with ``signatures``, ``postings`` and ``unmatched``, the accepted entries whose
    pattern matched no file, and returns its ``key, path, min_hashes``.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    classified = build_bodies(requests)
    matched = entry_matches(manifest_entries(classified), list_files(spark, root)).checkpoint()
    status = request_status(classified, matched)
    named = accepted_rows(status, matched).select("key", "path").distinct()
    texts = read_contents(named.select("path").distinct(), root).select("path", utf8_text("content").alias("text"))
    signed = named.join(sign_texts(texts, "text", SERVED_BUILD.k, family, id_cols=["path"]), "path")
    accepted = status.where(F.col("status") == ACCEPTED).select("request_id")
    unmatched = matched.where(F.col("path").isNull()).join(accepted, "request_id", "left_semi").drop("path")

    version = store.begin()
    store.write_table(version, "signatures", signed.select("key", "path", "min_hashes"))
    written = spark.read.parquet(f"{version}/signatures")
    flat = postings(written, "key", "min_hashes", M, n=SERVED_N, parts=SORTED_PARTS)
    store.write_table(version, "postings", flat, sort_by="band", dealt=True)
    store.write_table(version, "unmatched", unmatched)
    store.commit(version, SERVED_BUILD.record(family, source=root))
    return written
