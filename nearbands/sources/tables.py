"""Reading the Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns naming a row's position in its source file; together they identify a
# row across task retries, unlike an id generated at run time.
ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, with_row_id: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    With ``with_row_id`` the file path and row index of every row are added as
    ``_row_file`` and ``_row_index``; they are stable under recomputation and
    keep otherwise identical rows apart.
    """
    df = spark.read.parquet(table_path(folder, name))
    if with_row_id:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ROW_FILE),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    return df


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of an input with fewer parts than the session has cores out to all of them.

    For costly work on each row of a small table.  A table of many parts stays as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def files_fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """A short text that changes when a file of the table is added, removed or written again."""
    files = spark.read.parquet(table_path(folder, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    found = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("h")).collect()[0]
    return f"{found.n}:{found.h}"
