"""Real files with all kinds of names, and the index rebuilt from them; contents and requests are made up for the test."""

import json
import os

from plain_signatures import at, family, signature

from nearbands.functions.hashing import HashFamily
from nearbands.plans.storage import rebuild_index
from nearbands.plans.store import IndexStore
from nearbands.sources.file_store import list_files, read_contents, write_files

FILES = {
    "in/plain.txt": b"one two three", "in/_draft.txt": b"hidden draft words", "in/.dot": b"\xff\x00 not text", "in/empty": b"",
    "_top/.deep/a b": b"spaces in names", "in/ünï*[1]?%20.gz": b"not an archive", "k=1/part": b"one two three",
}


def test_every_byte_comes_back(spark, scratch_dir):
    rows = spark.createDataFrame(list(FILES.items()), "path string, content binary").repartition(3)
    assert write_files(rows, f"file://{scratch_dir}/files") == len(FILES)
    assert open(os.path.join(scratch_dir, "files/in/_draft.txt"), "rb").read() == FILES["in/_draft.txt"]
    listed = list_files(spark, f"{scratch_dir}/files")
    assert {r.path: r.size_bytes for r in listed.collect()} == {p: len(c) for p, c in FILES.items()}
    assert {r.path: bytes(r.content) for r in read_contents(listed, f"{scratch_dir}/files").collect()} == FILES


def test_rebuilt_index(spark, data_dir, scratch_dir):
    def body(*entries):
        return json.dumps([{"key": k, "documentPath": p} for k, p in entries])

    requests = spark.createDataFrame([
        (1, at(1), body(("K", "in/*"), ("K", "in/plain.txt"), ("L", "in/_draft.txt"))),
        (2, at(2), body(("K", "in/empty"), ("M", "_top/.deep/a ?"), ("N", "gone/*"))),
        (3, at(3), body(("X", "in/plain.txt"), ("X", "in/missing"))),
        (4, at(4), "[{"),
    ], "request_id long, received_at timestamp, body string")
    write_files(spark.createDataFrame(list(FILES.items()), "path string, content binary"), f"{scratch_dir}/files")
    pairs = family(spark, data_dir, "served_10")
    store = IndexStore(spark, f"{scratch_dir}/index")
    found = rebuild_index(requests, f"{scratch_dir}/files", HashFamily(tuple(pairs)), store).collect()
    want = {("K", p) for p in FILES if p.startswith("in/")} | {("L", "in/_draft.txt"), ("M", "_top/.deep/a b")}
    assert len(found) == len(want) and {(r.key, r.path): r.min_hashes for r in found} == {
        (k, p): signature(FILES[p].decode("utf-8", "replace"), 2, pairs) for k, p in want
    }
    assert [(r.key, r.document_path) for r in store.table("unmatched").collect()] == [("N", "gone/*")]
