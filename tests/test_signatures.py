"""Signing against golden values, and the two signing plans against each other."""

from pyspark.sql import functions as F

from nearbands.functions import INT_MAX, HashFamily
from nearbands.operators.index import cap_postings, linked_postings, posting_lists, postings
from nearbands.operators.search import query_profile, stored_profiles
from nearbands.operators.signatures import sign_integer_sets, sign_texts

GOLDEN = [
    ("This is a text", 3, -1233248911),
    ("This is a somewhat long text about something or other", 10, -1768377226),
    ("This is a somewhat kind of long text about something or another", 10, -1768377226),
    ("this is a foo text", 3, -728103049),
    ("this is a bar text", 3, -993485849),
    ("this is a sample document", 3, -1592000835),
]


def test_fixed_family_golden(spark):
    for method in ("aggregate", "arrays"):
        for text, n, value in GOLDEN:
            df = spark.createDataFrame([("k", text)], "key string, text string")
            row = sign_texts(df, "text", 2, HashFamily.fixed(n), ["key"], method=method).collect()[0]
            assert row.min_hashes == [value] * n


def test_integer_set_golden(spark):
    df = spark.createDataFrame([("k", 12312), ("k", 231321), ("k", 412421), ("k", 12312), ("k", None)],
                               "key string, item int")
    assert sign_integer_sets(df, ["key"], "item", HashFamily.fixed(2)).collect()[0].min_hashes == [9037534, 9037534]


def test_methods_agree_and_short_texts_get_max(spark):
    fam = HashFamily(((2071955389, 2001064405), (1676222421, 533677769), (689677823, 144697795)))
    rows = [(1, "a b c d e f"), (2, "a b"), (3, None), (4, ""), (5, "α β γ δ 😀 x y"), (6, "a b c d e f"), (7, "a  b")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    agg = {r.id: r.min_hashes for r in sign_texts(df, "text", 3, fam, ["id"]).collect()}
    arr = {r.id: r.min_hashes for r in sign_texts(df, "text", 3, fam, ["id"], method="arrays").collect()}
    assert agg == arr
    assert agg[2] == agg[3] == agg[4] == [INT_MAX] * 3
    assert agg[1] == agg[6]
    # Two spaces give an empty token, so 'a  b' has three tokens and one shingle.
    assert agg[7] != [INT_MAX] * 3
    assert all(-2**31 <= v < 2**31 for sig in agg.values() for v in sig)


def test_equal_rows_stay_separate(spark):
    df = spark.createDataFrame([(1, "k", "a b c"), (2, "k", "a b c")], "rid bigint, key string, text string")
    out = sign_texts(df, "text", 3, HashFamily.fixed(2), ["rid"], ["key"]).select("key", "min_hashes")
    assert out.count() == 2
    assert out.select(F.countDistinct("min_hashes")).collect()[0][0] == 1


def test_linked_postings_hold_profiles_and_sizes_and_mark_bands_of_one_key(spark):
    rows = [("a", [1, 2, 3, 4]), ("a", [1, 2, 3, 9]), ("b", [1, 2, 3, 7]), ("c", [5, 5, 5, 5, 5]), ("d", [1, 2])]
    sigs = spark.createDataFrame(rows, "key string, min_hashes array<bigint>")
    found = linked_postings(sigs, "key", "min_hashes", 3)
    assert sorted(tuple(r) for r in found.select("band", "key", "n", "n_rows", "n_entries", "linked").collect()) == [
        ("1-2-3", "a", 2, 2, 3, True), ("1-2-3", "b", 1, 1, 3, True), ("2-3-4", "a", 1, 1, 1, False),
        ("2-3-7", "b", 1, 1, 1, False), ("2-3-9", "a", 1, 1, 1, False), ("5-5-5", "c", 3, 1, 3, False),
    ]
    asked = spark.createDataFrame([("a",), ("c",), ("a",)], "key string")
    wanted = query_profile(sigs.where("key IN ('a', 'c')"), "key", "min_hashes", 3)
    assert sorted(stored_profiles(found, asked).collect()) == sorted(wanted.collect())
    plain = posting_lists(postings(sigs, "key", "min_hashes", 3))
    assert sorted(posting_lists(found).collect()) == sorted(plain.collect())
    kept, dropped = cap_postings(found, 2)
    assert {r.band for r in kept.collect()} == {"2-3-4", "2-3-7", "2-3-9"}
    assert sorted(tuple(r) for r in dropped.collect()) == [("1-2-3", 3), ("5-5-5", 3)]


def test_index_is_dealt_out_by_band_in_one_shuffle(spark):
    rows = [(f"k{i % 40}", [1, 2, 3, i % 7, i]) for i in range(200)]
    sigs = spark.createDataFrame(rows, "key string, min_hashes array<bigint>")
    dealt = postings(sigs, "key", "min_hashes", 3, parts=2)
    assert sorted(dealt.collect()) == sorted(postings(sigs, "key", "min_hashes", 3).collect())
    spread = dealt.withColumn("at", F.spark_partition_id()).groupBy("band").agg(F.count_distinct("at").alias("n"))
    assert spread.agg(F.max("n")).first()[0] <= 2
    plan = dealt.sortWithinPartitions("band")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
