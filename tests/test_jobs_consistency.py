"""Jobs that must agree with each other, run on the smallest tables and the odd ones."""

import json
import os

import pytest
from pyspark.sql import functions as F

from nearbands.plans import keyed_texts, signature_table
from nearbands.streaming import search_stream, sign_stream


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stream_signing_equals_batch(spark, folder):
    streamed = sign_stream.stream_sign_texts(spark, folder)
    batch = keyed_texts.build_index_from_table(spark, folder)
    assert _bag(streamed, ["key", "min_hashes"]) == _bag(batch, ["key", "min_hashes"])
    # A second run resumes from its checkpoint and adds nothing.
    again = sign_stream.stream_sign_texts(spark, folder)
    assert again.count() == streamed.count()


def test_stream_search_equals_batch(spark, folder):
    cols = ["request_id", "key", "neighbor", "score", "rank"]
    assert _bag(search_stream.stream_search_requests(spark, folder), cols) == _bag(
        signature_table.find_neighbors(spark, folder), cols
    )


def test_neighbor_lists_agree_with_ranking(spark, folder):
    ranked = signature_table.rank_neighbors(spark, folder)
    lists = signature_table.neighbor_lists_job(spark, folder)
    flat = lists.select("key", F.posexplode("neighbors").alias("pos", "n")).select(
        "key", F.col("n.docKey").alias("neighbor"), F.col("n.score").alias("score"), (F.col("pos") + 1).cast("int").alias("rank")
    )
    assert _bag(flat, ["key", "neighbor", "score", "rank"]) == _bag(ranked, ["key", "neighbor", "score", "rank"])
    keys = signature_table.signature_rows(spark, folder).select("key").distinct().count()
    assert lists.count() == keys
    for r in lists.limit(50).collect():
        assert json.loads(r.json) == [{"docKey": n.docKey, "score": n.score} for n in r.neighbors]


def test_local_search_response_agrees_with_find_neighbors(spark, folder):
    answers = signature_table.find_neighbors(spark, folder).collect()
    expected = {}
    for r in answers:
        expected.setdefault(r.request_id, {}).setdefault(r.key, []).append((r.rank, r.neighbor, r.score))
    for r in signature_table.local_search_response(spark, folder).collect():
        obj = json.loads(r.response)
        for key, lst in obj.items():
            want = [{"docKey": n, "score": s} for _, n, s in sorted(expected.get(r.request_id, {}).get(key, []))]
            assert lst == want


def test_approx_forms_hold_their_bounds(spark, folder):
    cand = signature_table.approx_top_candidates(spark, folder)
    per_key = cand.groupBy("key").count().agg(F.max("count")).collect()[0][0]
    assert per_key is None or per_key <= 11
    approx = signature_table.approx_find_neighbors(spark, folder)
    assert approx.where(F.col("key") == F.col("neighbor")).count() == 0
    assert approx.groupBy("request_id", "key").count().where(F.col("count") > 11).count() == 0
