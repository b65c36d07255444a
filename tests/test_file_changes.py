"""The index that follows a file store: late, repeated, overwriting and deleting writes, restarts and merges."""

import os
from collections import Counter

import pytest
from plain_signatures import at, family, index_of

from nearbands.operators.index import posting_lists
from nearbands.streaming.common import run_to_end, table_stream
from nearbands.streaming.file_changes import FileIndex, start_following

SCHEMA = "path string, written_at timestamp, content binary"
# Made up for the test: each list is what arrives before the stream is started again.
ARRIVALS = [
    [("a", at(1), b"one two three"), ("b", at(1), b"one two four"), ("empty", at(1), b""), ("c", at(3), b"late is stale")],
    [("a", at(2), b"new words in a"), ("a", at(2), b"new words in a"), ("b", at(2), None), ("c", at(1), b"older than the known one")],
    [("a", at(1), b"one two three"), ("b", at(1), b"one two four"), ("d", at(4), b"\xff\xfe odd bytes")],
    [("b", at(3), b"one two three"), ("d", at(5), None), ("d", at(4), b"\xff\xfe odd bytes")],
    [("c", at(4), b"late is stale")],
]


@pytest.mark.parametrize("merge_every", [2, 100])
def test_index_follows_the_store(spark, data_dir, scratch_dir, merge_every):
    params = spark.read.parquet(f"{data_dir}/sf0.001/hash_params.parquet")
    current = {}
    for rows in ARRIVALS:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/file_writes.parquet")
        source = table_stream(spark, scratch_dir, "file_writes", max_files_per_trigger=1)
        run_to_end(start_following(spark, source, params, f"{scratch_dir}/index", {"availableNow": True}, merge_every))
        for path, when, content in rows:
            if when > current.get(path, (at(1, 0).replace(year=2000), None))[0]:
                current[path] = (when, content)
        files = {p: c.decode("utf-8", "replace") for p, (_, c) in current.items() if c is not None}
        found = posting_lists(FileIndex(spark, f"{scratch_dir}/index").postings()).collect()
        assert Counter((r.band, tuple(r["keys"]), r.n_entries) for r in found) == index_of(files, family(spark, data_dir, "served_10"))


def test_replayed_batch_changes_nothing(spark, data_dir, scratch_dir):
    """A batch that ran but was not recorded as done runs again."""
    params = spark.read.parquet(f"{data_dir}/sf0.001/hash_params.parquet")
    for rows in ARRIVALS[:2]:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/file_writes.parquet")

    def follow(state):
        stream = table_stream(spark, scratch_dir, "file_writes")
        query = start_following(spark, stream, params, f"{scratch_dir}/{state}", {"availableNow": True}, 1)
        run_to_end(query)
        return sorted(map(tuple, FileIndex(spark, f"{scratch_dir}/index").postings().collect()))

    first = follow("index")
    os.remove(f"{scratch_dir}/index/_checkpoint/commits/0")
    os.remove(f"{scratch_dir}/index/_checkpoint/commits/.0.crc")
    assert first and follow("index") == first
