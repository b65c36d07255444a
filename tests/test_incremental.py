"""Growing and replaced inputs: request bodies, stored indexes, appended batches, streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nearbands.plans import signature_table
from nearbands.plans.keyed_texts import upsert_batch
from nearbands.plans.store import IndexStore
from nearbands.sources.requests import search_bodies
from nearbands.sources.tables import read_table
from nearbands.streaming.common import run_to_end, table_stream

# Bodies made up for the test.
BODIES = [
    ('["a", "b"]\n', ["a", "b"]),
    ("['a b', \"c'd\"]", ["a b", "c'd"]),
    ("[abc, def]", ["abc", "def"]),
    ("[1.0, 1.50, 1e5, -0, true]", ["1.0", "1.50", "1e5", "-0", "true"]),
    ('["x \\"1, y\\" z"]', ['x "1, y" z']),
    ("[]", []),
    ('["a"] x]', "bad_body"),
    ('["a"]["b"]', "bad_body"),
    ('["a"],["b"]', "bad_body"),
    ('["a"]],[["b"]', "bad_body"),
    ('["a", "b', "bad_body"),
    ('{"keys": ["a"]}', "bad_body"),
    ("", "bad_body"),
    ('["a", null]', "bad_element"),
]


def test_request_bodies(spark):
    now = dt.datetime(2026, 9, 1)
    requests = spark.createDataFrame(
        [(i, now, body) for i, (body, _) in enumerate(BODIES)], "request_id long, received_at timestamp, body string"
    )
    got = {r.request_id: r["keys"] if r.status == "accepted" else r.status for r in search_bodies(requests).collect()}
    assert got == {i: want for i, (_, want) in enumerate(BODIES)}


def test_replaced_table_is_indexed_again(spark, scratch_dir):
    def bands(value):
        rows = spark.createDataFrame([("a", [value] * 20)], "key string, min_hashes array<bigint>")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{scratch_dir}/minhash_rows.parquet")
        return [r.band for r in signature_table.hot_band_report(spark, scratch_dir).collect()]

    assert bands(1) == ["1-1-1"]
    assert bands(2) == ["2-2-2"]


def _texts(spark, rows):
    made = spark.createDataFrame(rows, "key string, text string, day int")
    return made.select("key", "text", F.make_timestamp(F.lit(2026), F.lit(9), "day", F.lit(0), F.lit(0), F.lit(0)).alias("loaded_at"))


def test_upserts_keep_the_latest_texts(spark, scratch_dir, data_dir):
    params = read_table(spark, f"{data_dir}/sf0.001", "hash_params")
    store = IndexStore(spark, f"{scratch_dir}/upserts")
    first = _texts(spark, [("a", "old words here", 2), ("b", "stays as it is", 2)])
    newer = _texts(spark, [("a", "new words here", 3), ("a", None, 3)])
    older = _texts(spark, [("b", "came too late", 1)])
    for batch in (first, newer, older, newer):
        stored = upsert_batch(store, batch, params)
    want = _texts(spark, [("a", "new words here", 3), ("a", None, 3), ("b", "stays as it is", 2)])
    expected = want.select("key", F.sha2("text", 256)).collect()
    assert sorted(map(str, stored.select("key", "text_sha256").collect())) == sorted(
        str(r).replace("sha2(text, 256)", "text_sha256") for r in expected
    )


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_read_files_and_folders(spark, scratch_dir, as_folder):
    table, parts = f"{scratch_dir}/things.parquet", spark.range(3).repartition(3)
    if as_folder:
        parts.write.parquet(table)
    else:
        parts.toPandas().to_parquet(table)

    def arrived():
        stream = table_stream(spark, scratch_dir, "things").writeStream.format("parquet")
        run_to_end(stream.option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start(f"{scratch_dir}/out"))
        return sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/out").collect())

    assert arrived() == [0, 1, 2]
    if as_folder:
        spark.range(3, 5).write.mode("append").parquet(table)
        assert arrived() == [0, 1, 2, 3, 4]
