"""Files below a folder of a local, shared or object store, whatever their names.

Spark's own file sources leave out empty files and those whose name starts with
``_`` or ``.``.  These functions list and read them all, in tasks: a folder is
listed by one task, a file is read by one.  The folder is a path or a URI that
``pyarrow.fs`` knows, and every executor has to reach it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbands.plans.store import ensure_checkpoint_dir

#: Content that a task holds at a time, unless one file is larger.
BATCH_BYTES = 32 << 20


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "/", root))
    return store, path.rstrip("/")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: ``path, size_bytes, modified_at``, with paths as seen from ``root``.

    Folders are listed level by level, each level by as many tasks as the
    session has partitions.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.path[len(base) + 1 :] for f in found], pa.string()),
                     pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                     pa.array([f.size for f in found], pa.int64()),
                     pa.array([f.mtime for f in found], pa.timestamp("us", "UTC"))],
                    ["path", "is_folder", "size_bytes", "modified_at"],
                )

    ensure_checkpoint_dir(spark)
    files, folders = None, spark.createDataFrame([("",)], "path string")
    while True:
        level = folders.mapInArrow(listed, "path string, is_folder boolean, size_bytes long, modified_at timestamp").checkpoint()
        here = level.where("not is_folder").drop("is_folder")
        files = here if files is None else files.unionByName(here)
        below = level.where("is_folder").select("path")
        if below.isEmpty():
            return files
        folders = below.repartition("path")


def read_contents(files: DataFrame, root: str) -> DataFrame:
    """``path, content`` with the bytes of every listed file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            paths, contents, size = [], [], 0
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(f"{base}/{path}", compression=None) as file:
                    contents.append(file.read())
                paths.append(path)
                size += len(contents[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(contents, pa.binary())], ["path", "content"])
                    paths, contents, size = [], [], 0
            if paths:
                yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(contents, pa.binary())], ["path", "content"])

    return files.select("path").repartition("path").mapInArrow(read, "path string, content binary")


def write_files(files: DataFrame, root: str) -> int:
    """Write each row of ``path, content`` as a file below ``root`` and return their number.

    A task that runs again writes the same files again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                store.create_dir(f"{base}/{path}".rsplit("/", 1)[0], recursive=True)
                with store.open_output_stream(f"{base}/{path}", compression=None) as file:
                    file.write(content)
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], ["n"])

    return files.select("path", F.coalesce("content", F.lit(b"")).alias("content")).mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0
