"""Appends, merging and removal of versions; signatures are made up for the test."""

import datetime as dt
import os
from collections import Counter

import pytest
from plain_signatures import bands
from pyspark.sql import functions as F

from nearbands.plans.growing_index import SIGNATURES, GrowingIndex

DAY = dt.date(2026, 9, 1)
ROWS = [(DAY + dt.timedelta(days=i % 11), f"k{i % 7}", [i % 3] * 10 + [i] * 10) for i in range(60)]


def lists(rows):
    found = {}
    for _, key, values in rows:
        for band in bands(values):
            found.setdefault(band, []).append(key)
    return {band: (sorted(keys), len(keys)) for band, keys in found.items()}


def held(index):
    return {r.band: (r["keys"], r.n_entries) for r in index.lists().collect()}


def test_grows_by_day(spark, scratch_dir):
    index = GrowingIndex(spark, f"{scratch_dir}/index", merge_at=3)
    index.append(spark.createDataFrame(ROWS, SIGNATURES).withColumn("append", F.col("day").cast("string")))
    assert held(index) == lists(ROWS)
    assert Counter(map(str, index.signatures().collect())) == Counter(map(str, spark.createDataFrame(ROWS, SIGNATURES).collect()))
    want = []
    for day in sorted({r[0] for r in ROWS}):
        so_far = lists([r for r in ROWS if r[0] <= day])
        want.append((day, sum(r[0] <= day for r in ROWS), len(so_far), max(n for _, n in so_far.values())))
    assert sorted(map(tuple, index.history().collect())) == want
    # 11 appends: one part of nine, and two more.
    parts = index.live.params["parts"]
    assert [level for _, level in parts] == [2, 0, 0]
    stored = {os.path.relpath(f, f"{scratch_dir}/index") for f, _, files in os.walk(f"{scratch_dir}/index/parts")
              if any(name.endswith(".parquet") for name in files)}
    before = index.store.finished()[0].params["parts"]
    assert stored == {part.format(table=t) for part, _ in parts + before for t in ("signatures", "postings")}
    assert len(index.store.finished()) == 2


def test_repeated_and_interrupted_appends(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/index"
    first, second = (
        spark.createDataFrame([r for r in ROWS if (r[0] == DAY) == (name == "1")], SIGNATURES).withColumn("append", F.lit(name))
        for name in "12"
    )
    index = GrowingIndex(spark, path)
    assert held(index) == {} and index.history().count() == 0
    index.append(first)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(index.store, "commit", stop)
        with pytest.raises(RuntimeError):
            index.append(second)
    assert held(GrowingIndex(spark, path)) == lists([r for r in ROWS if r[0] == DAY])
    again = GrowingIndex(spark, path)
    for rows in (first, second, second, first):
        again.append(rows)
    assert held(again) == held(GrowingIndex(spark, path)) == lists(ROWS)
