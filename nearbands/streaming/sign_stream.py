"""Sign corpus rows as they arrive and keep the band index current.

Each micro-batch is signed row by row (``array_min`` over the row's shingle
hashes needs no shuffle and no state), its signatures are appended, and its
flat postings are appended as a delta.  The live band index is the sum of the
deltas (see ``nearbands.operators.index.merge_postings``), so the index is
current after every batch without rewriting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearbands.operators.index import merge_postings, postings
from nearbands.operators.signatures import sign_texts
from nearbands.plans.params import M, TABLE_BUILD, TABLE_N
from nearbands.plans.store import store_for
from nearbands.sources.tables import read_table
from nearbands.streaming.common import run_to_end, table_stream, write_batch


def start_signing(spark: SparkSession, source: DataFrame, hash_params: DataFrame, base: str, trigger: dict):
    family = TABLE_BUILD.family(hash_params)

    def process(batch: DataFrame, batch_id: int) -> None:
        signed = sign_texts(
            batch, "text", TABLE_BUILD.k, family, id_cols=["key"], carry_cols=["loaded_at"], method="arrays"
        ).select("key", "loaded_at", "min_hashes")
        write_batch(signed, f"{base}/signatures", batch_id)
        written = batch.sparkSession.read.parquet(f"{base}/signatures/batch_id={batch_id}")
        write_batch(postings(written, "key", "min_hashes", M, n=TABLE_N), f"{base}/postings", batch_id)

    return (
        source.select("key", "text", "loaded_at")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def live_postings(spark: SparkSession, base: str) -> DataFrame:
    """The current flat band index: all appended deltas merged."""
    return merge_postings(spark.read.parquet(f"{base}/postings").select("band", "key", "n"))


def stream_sign_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the corpus through signing; returns the stored signatures ``key, min_hashes``."""
    base = store_for(spark, "signing_stream", folder).path
    query = start_signing(
        spark, table_stream(spark, folder, "keyed_texts"), read_table(spark, folder, "hash_params"), base,
        {"availableNow": True},
    )
    run_to_end(query)
    return spark.read.parquet(f"{base}/signatures").select("key", "min_hashes")
