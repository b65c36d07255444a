"""Answer search requests as they arrive, each request id once.

Every micro-batch classifies its bodies, quarantines the rejected ones,
drops request ids already seen by earlier batches (retries may arrive much
later, so no watermark is used to forget them), and searches the distinct
requested keys of the batch against the stored index in one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.operators.search import stored_profiles, top_neighbors
from nearbands.plans.params import TOP_K
from nearbands.plans.signature_table import linked_index
from nearbands.plans.store import store_for
from nearbands.sources.requests import ACCEPTED, requested_keys, search_bodies
from nearbands.streaming.common import earlier_batches, run_to_end, table_stream, write_batch


def start_search(spark: SparkSession, source: DataFrame, flat: DataFrame, base: str, trigger: dict):
    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = earlier_batches(s, f"{base}/seen", batch_id)
        fresh = batch if seen is None else batch.join(seen.select("request_id"), "request_id", "left_anti")
        classified = search_bodies(fresh)
        write_batch(classified.select("request_id").distinct(), f"{base}/seen", batch_id)
        write_batch(
            classified.where(F.col("status") != ACCEPTED).select("request_id", "received_at", "status", "body"),
            f"{base}/quarantine",
            batch_id,
        )
        keys = requested_keys(classified)
        ranked = top_neighbors(stored_profiles(flat, keys), flat, TOP_K)
        answers = keys.select("request_id", "key").join(ranked.withColumnRenamed("q", "key"), "key").select(
            "request_id", "key", F.col("d").alias("neighbor"), "score", "rank"
        )
        write_batch(answers, f"{base}/answers", batch_id)

    return (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the search requests; returns every answer ``request_id, key, neighbor, score, rank``."""
    base = store_for(spark, "search_stream", folder).path
    query = start_search(
        spark, table_stream(spark, folder, "search_requests"), linked_index(spark, folder), base, {"availableNow": True}
    )
    run_to_end(query)
    return spark.read.parquet(f"{base}/answers").select("request_id", "key", "neighbor", "score", "rank")
