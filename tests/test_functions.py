"""Golden values and edge cases of the column expressions."""

from pyspark.sql import functions as F

from nearbands.functions import HashFamily, band_array, shingle_hash, shingles, tokens
from nearbands.sources.requests import build_bodies, requested_keys, search_bodies


def test_shingle_hash_golden(spark):
    cases = {
        "this is a": 1528595244,
        "is a sample": 440000638,
        "a sample document": 236246290,
        "b": 98,
        "c": 98,
        "Aa": 2112,
        "BB": 2112,
        "é😀": 1996812,
        "": 0,
    }
    df = spark.createDataFrame([(s,) for s in cases], "s string")
    got = {r.s: r.h for r in df.select("s", shingle_hash("s").alias("h")).collect()}
    assert got == cases


def test_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (None,)], "t string")
    got = [r.toks for r in df.select(tokens("t").alias("toks")).collect()]
    assert got == [["a", "", "b", ""], [""], None]


def test_shingles_need_k_tokens(spark):
    df = spark.createDataFrame([("this is a sample document",), ("short document",), (None,)], "t string")
    rows = df.select(F.size(shingles(tokens("t"), 3)).alias("n"), F.size(shingles(tokens("t"), 23)).alias("m")).collect()
    assert [(r.n, r.m) for r in rows] == [(3, 0), (0, 0), (0, 0)]


def test_band_format_and_short_signatures(spark):
    df = spark.createDataFrame([([1, -2, 3, 4],), ([1, 2],)], "s array<bigint>")
    got = [r.b for r in df.select(band_array("s", 3).alias("b")).collect()]
    assert got == [["1--2-3", "-2-3-4"], []]


def test_fixed_family():
    fam = HashFamily.fixed(3)
    assert fam.pairs == ((1101, 789),) * 3


def test_search_body_acceptance(spark):
    # Request bodies made up for the test.
    bodies = [
        (1, '["a", "b", "a"]'),
        (2, "['x', 'y']"),
        (3, '["a", 42, true]'),
        (4, '["a", null]'),
        (5, '{"keys": ["a"]}'),
        (6, '["a", "b"'),
        (7, "[]"),
        (1, '["a", "b", "a"]'),
    ]
    df = spark.createDataFrame(
        [(i, b) for i, b in bodies], "request_id bigint, body string"
    ).withColumn("received_at", F.current_timestamp())
    classified = search_bodies(df)
    status = {r.request_id: r.status for r in classified.collect()}
    assert status == {1: "accepted", 2: "accepted", 3: "accepted", 4: "bad_element", 5: "bad_body", 6: "bad_body", 7: "accepted"}
    keys = sorted((r.request_id, r.key, r.first_pos) for r in requested_keys(classified).collect())
    assert keys == [(1, "a", 0), (1, "b", 1), (2, "x", 0), (2, "y", 1), (3, "42", 1), (3, "a", 0), (3, "true", 2)]


def test_build_body_acceptance(spark):
    # Manifest bodies made up for the test.
    bodies = [
        (1, '[{"key": "k1", "documentPath": "a/b.txt"}]'),
        (2, "[{ key: 'k2', documentPath: 'a/*.txt' }]"),
        (3, '[{"key": 7, "documentPath": "a/b.txt"}]'),
        (4, '[{"key": null, "documentPath": "a/b.txt"}]'),
        (5, '[{"key": "k5"}]'),
        (6, '[{"key": "k6", "documentPath": "a/b.txt"}'),
        (7, "[]"),
    ]
    df = spark.createDataFrame(bodies, "request_id bigint, body string").withColumn("received_at", F.current_timestamp())
    got = {r.request_id: (r.status, r.n_entries) for r in build_bodies(df).collect()}
    assert got == {
        1: ("accepted", 1), 2: ("accepted", 1), 3: ("accepted", 1), 4: ("bad_entry", 1),
        5: ("bad_entry", 1), 6: ("bad_body", None), 7: ("accepted", 0),
    }
