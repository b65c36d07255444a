"""The served build as a stream of build requests.

Each micro-batch drops request ids seen before, validates and signs the new
requests, quarantines the rejected ones, and - when its newest accepted build
with rows is newer (by ``received_at``, then ``request_id``) than the live
one - writes that build as a new index version.  A version becomes visible
only when its parameters are written, so readers never see a half-written
index, and a late request never replaces a newer live build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.operators.index import postings
from nearbands.operators.manifests import validate_builds
from nearbands.plans.build import sign_build_rows
from nearbands.plans.params import M, SERVED_BUILD, SERVED_N
from nearbands.plans.store import SORTED_PARTS, IndexStore, store_for
from nearbands.sources.requests import ACCEPTED
from nearbands.sources.tables import read_table
from nearbands.streaming.common import earlier_batches, run_to_end, table_stream, write_batch


def start_builds(spark: SparkSession, source: DataFrame, files: DataFrame, hash_params: DataFrame,
                 store: IndexStore, trigger: dict):
    family = SERVED_BUILD.family(hash_params)
    base = store.path

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = earlier_batches(s, f"{base}/seen", batch_id)
        fresh = batch if seen is None else batch.join(seen.select("request_id"), "request_id", "left_anti")
        status, rows = validate_builds(fresh, files)
        write_batch(status.select("request_id", "received_at", "status"), f"{base}/seen", batch_id)
        write_batch(status.where(F.col("status") != ACCEPTED), f"{base}/quarantine", batch_id)
        newest = rows.agg(F.max(F.struct("received_at", "request_id")).alias("b")).collect()[0].b
        if newest is None:
            return
        live = store.latest()
        if live is not None:
            live_at = live.params.get("live_received_at")
            live_id = live.params.get("live_build")
            if live_at is not None and (live_at, live_id) >= (newest.received_at.isoformat(), newest.request_id):
                return
        chosen = sign_build_rows(rows.where(F.col("request_id") == F.lit(newest.request_id)), files, family, SERVED_BUILD.k)
        version = store.begin()
        store.write_table(version, "signatures", chosen.select("request_id", "key", "path", "min_hashes"))
        written = s.read.parquet(f"{version}/signatures")
        flat = postings(written, "key", "min_hashes", M, n=SERVED_N, parts=SORTED_PARTS)
        store.write_table(version, "postings", flat, sort_by="band", dealt=True)
        store.commit(
            version,
            SERVED_BUILD.record(
                family, live_build=newest.request_id, live_received_at=newest.received_at.isoformat(),
                batch_id=batch_id,
            ),
        )

    return (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the build requests; returns the live signature table ``key, path, min_hashes``."""
    store = store_for(spark, "build_stream", folder)
    query = start_builds(
        spark, table_stream(spark, folder, "build_requests"), read_table(spark, folder, "stored_files"),
        read_table(spark, folder, "hash_params"), store, {"availableNow": True},
    )
    run_to_end(query)
    live = store.latest()
    if live is None:
        schema = "key string, path string, min_hashes array<bigint>"
        return spark.createDataFrame([], schema)
    return store.table("signatures", live).select("key", "path", "min_hashes")
